"""Market analysis: how often has this exact price won before, and what is it worth?

History (`market_results`) is unpivoted once into one row per market and side,
flagged with the hit rules, and aggregated into price buckets keyed by
(sport, option, league, side, price). Partial aggregation runs before the
shuffle, so a popular price or a dominant team never concentrates rows in one
task: the shuffle carries at most one row per bucket per input partition.
Open markets are then looked up in the buckets by equality joins on the exact
price; the bucket tables are small and adaptive execution broadcasts them once
their size is known.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith import config
from oddsmith.functions.columns import ratio, ts_literal
from oddsmith.functions.rules import ANALYSIS_RULES, RuleSet, hit_expr
from oddsmith.schemas import EV, MARKET_ANALYSIS_COLUMNS, MARKET_KEY, RATE, SIDES

BUCKET_KEY = ["sport_type", "bet_option", "league", "side", "odds"]

# Columns that identify one analysed market; identical rows collapse on them.
ANALYSIS_MARKET_COLUMNS = [
    "game_number", "sport_type", "league", "bet_option", "home_team", "away_team",
    "odds_win", "odds_draw", "odds_lose", "round",
]

_PRICE_OF = {"win": "odds_win", "draw": "odds_draw", "lose": "odds_lose"}


def open_markets(markets: DataFrame, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Markets whose deadline is strictly after `as_of`; NULL deadlines are closed."""
    return markets.filter(F.col("deadline_date") > ts_literal(as_of))


def outcome_hits(results: DataFrame, rules: RuleSet = ANALYSIS_RULES,
                 keep: list[str] | None = None) -> DataFrame:
    """Three rows per history row (win, draw, lose) with that side's price and
    whether it hit under the count rule and under the rate rule."""
    keep = MARKET_KEY if keep is None else keep
    result, option = F.col("game_result"), F.col("bet_option")
    per_side = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(_PRICE_OF[side]).alias("odds"),
            hit_expr(rules.side(side).count, result, option).alias("count_hit"),
            hit_expr(rules.side(side).rate, result, option).alias("rate_hit"),
        )
        for side in SIDES
    ]
    return results.select(*keep, F.inline(F.array(*per_side)))


def odds_buckets(results: DataFrame, rules: RuleSet = ANALYSIS_RULES) -> DataFrame:
    """Per (sport, option, league, side, price): games, hits and hit rate.

    `games` counts every row including cancelled, unplayed and NULL results;
    `hits` uses the count rule and `rate` the rate rule, so hits can be above
    zero while the rate is 0.00. `rate_hits` is kept for pooling.
    """
    hits = outcome_hits(results, rules, keep=["sport_type", "bet_option", "league"])
    return (
        hits.groupBy(*BUCKET_KEY)
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if("count_hit").alias("hits"),
            F.count_if("rate_hit").alias("rate_hits"),
        )
        .withColumn("rate", ratio("rate_hits", "games", 2).cast(RATE))
    )


def _fanout(buckets: DataFrame) -> DataFrame:
    """Buckets plus copies of the draw and lose buckets under (win, 0) and of
    the win and draw buckets under (lose, 0), marked as `copied`."""
    b = buckets.select(*BUCKET_KEY, "games", "hits", "rate")
    zero = F.lit(0).cast("decimal(8,2)")
    targets = F.array(
        F.struct(F.col("side").alias("t_side"), F.col("odds").alias("t_odds")),
        F.when(F.col("side") != "win", F.struct(F.lit("win").alias("t_side"), zero.alias("t_odds"))),
        F.when(F.col("side") != "lose", F.struct(F.lit("lose").alias("t_side"), zero.alias("t_odds"))),
    )
    return (
        b.select("*", F.explode(F.filter(targets, lambda t: t.isNotNull())).alias("t"))
        .select("sport_type", "bet_option", "league",
                F.col("t.t_side").alias("side"), F.col("t.t_odds").alias("odds"),
                (F.col("t.t_side") != F.col("side")).alias("copied"),
                "games", "hits", "rate")
    )


def _lookup_price(side: str) -> Column:
    price = F.col(_PRICE_OF[side])
    if side == "draw":
        # A draw price of 0 (two-way option) or 1 is never looked up.
        return F.when(~price.isin(0, 1), price)
    return price


def price_lookup(buckets: DataFrame, zero_price_fanout: bool = True, pool_copies: bool = True) -> DataFrame:
    """One lookup row per (sport, option, side, price) holding both scopes.

    `all_games`, `all_hits`, `all_rate` pool every league: summed games and
    hits and their rate round(hits / games, 2); `by_league` maps each league
    to its own (games, hits, rate).

    With `zero_price_fanout`, a market whose win or lose price is 0 also
    matches the buckets of the other sides: every draw and lose bucket is
    copied under (win, 0), every win and draw bucket under (lose, 0). The
    league figures of such a key are the largest per column and the pooled
    figures are sums, as an OR-join of a market to all its candidate buckets
    would give; without `pool_copies` they leave the copies out. The map holds
    one entry per league that quoted the price, so its size is bounded by the
    leagues of one sport, not by the history. Building both scopes in one chain
    of aggregations means the history is scanned and aggregated once.
    """
    b = _fanout(buckets) if zero_price_fanout else buckets.select(
        *BUCKET_KEY, "games", "hits", "rate", F.lit(False).alias("copied"))
    pooled = lambda c: F.sum(c if pool_copies else F.when(~F.col("copied"), F.col(c)))
    per_league = b.groupBy(*BUCKET_KEY).agg(
        F.max("games").alias("games"), F.max("hits").alias("hits"), F.max("rate").alias("rate"),
        pooled("games").alias("_sum_games"), pooled("hits").alias("_sum_hits"))
    entry = F.when(F.col("league").isNotNull(), F.struct(
        F.col("league").alias("key"),
        F.struct("games", "hits", "rate").alias("value")))
    return (
        per_league.groupBy("sport_type", "bet_option", "side", "odds")
        .agg(F.sum("_sum_games").alias("all_games"), F.sum("_sum_hits").alias("all_hits"),
             F.map_from_entries(F.collect_list(entry)).alias("by_league"))
        .withColumn("all_rate", ratio("all_hits", "all_games", 2).cast(RATE))
    )


def lookup_hit_stats(markets: DataFrame, lookup: DataFrame, key: list[str],
                     multiplicity: str | None = None) -> DataFrame:
    """Add {side}_league_{games,hits,rate} and {side}_all_{games,hits,rate}
    from a `price_lookup`, for frames whose `key` columns identify each row
    (one row per distinct market). With `multiplicity`, pooled games and hits
    are multiplied by that column (a market listed n times counts its history
    n times); rates are unchanged by it.

    Markets are unpivoted to one row per side, joined once to the lookup on
    (sport, option, side, price), and folded back to one row per market. The
    fold-back shuffles only the markets, three rows each.
    """
    carried = key + ([multiplicity] if multiplicity else [])
    per_side = F.array(*[
        F.struct(F.lit(side).alias("_side"), _lookup_price(side).alias("_price"))
        for side in SIDES
    ])
    # Sides without a price match nothing; a negative stand-in spreads them over the join's tasks.
    spread = -(F.pmod(F.xxhash64(*carried), F.lit(100_000)) + 1).cast("decimal(8,2)")
    asked = F.col("_price").isNotNull() | (F.col("_side") == "win")  # the win side stays, so that no market is lost
    long = markets.select(*carried, F.inline(per_side)).filter(asked).withColumn("_price", F.coalesce("_price", spread))
    table = lookup.select(
        F.col("sport_type").alias("_k_sport"), F.col("bet_option").alias("_k_option"),
        F.col("side").alias("_k_side"), F.col("odds").alias("_k_odds"),
        "all_games", "all_hits", "all_rate", "by_league")
    joined = long.join(
        table,
        (F.col("sport_type") == F.col("_k_sport")) & (F.col("bet_option") == F.col("_k_option"))
        & (F.col("_side") == F.col("_k_side")) & (F.col("_price") == F.col("_k_odds")),
        "left",
    ).withColumn("_own", F.try_element_at("by_league", F.col("league")))
    scale = F.col(multiplicity) if multiplicity else None

    def side_value(side: str, value: Column, scaled: bool = False) -> Column:
        v = value * scale if scaled and scale is not None else value
        return F.max(F.when(F.col("_side") == side, v))

    figures = []
    for side in SIDES:
        figures += [
            side_value(side, F.col("_own.games")).alias(f"{side}_league_games"),
            side_value(side, F.col("_own.hits")).alias(f"{side}_league_hits"),
            side_value(side, F.col("_own.rate")).alias(f"{side}_league_rate"),
            side_value(side, F.col("all_games"), True).alias(f"{side}_all_games"),
            side_value(side, F.col("all_hits"), True).alias(f"{side}_all_hits"),
            side_value(side, F.col("all_rate")).alias(f"{side}_all_rate"),
        ]
    return joined.groupBy(*carried).agg(*figures)


def attach_lookup_stats(markets: DataFrame, lookup: DataFrame,
                        multiplicity: str | None = None) -> DataFrame:
    """The columns of `lookup_hit_stats`, by one left join per side: row-wise
    with no aggregation, so it serves streams joined to a static, materialised
    lookup (three joins against one table built from one pass over the
    history)."""
    out = markets
    for side in SIDES:
        table = lookup.filter(F.col("side") == side).select(
            F.col("sport_type").alias("_k_sport"), F.col("bet_option").alias("_k_option"),
            F.col("odds").alias("_k_odds"), "all_games", "all_hits", "all_rate", "by_league")
        scale = F.col(multiplicity) if multiplicity else F.lit(1)
        own = F.try_element_at("by_league", F.col("league"))
        out = (
            out.join(table,
                     (F.col("sport_type") == F.col("_k_sport")) & (F.col("bet_option") == F.col("_k_option"))
                     & (_lookup_price(side) == F.col("_k_odds")), "left")
            .withColumns({
                f"{side}_league_games": own["games"],
                f"{side}_league_hits": own["hits"],
                f"{side}_league_rate": own["rate"],
                f"{side}_all_games": F.col("all_games") * scale,
                f"{side}_all_hits": F.col("all_hits") * scale,
                f"{side}_all_rate": F.col("all_rate"),
            })
            .drop("_k_sport", "_k_option", "_k_odds", "all_games", "all_hits", "all_rate", "by_league")
        )
    return out


def ev(rate: str | Column, price: str | Column) -> Column:
    """Expected value of a 10,000 stake: (rate * price - 1) * 10000, exact decimal."""
    r = F.col(rate) if isinstance(rate, str) else rate
    p = F.col(price) if isinstance(price, str) else price
    return ((r * p - F.lit(1)) * F.lit(10000)).cast(EV)


def add_expected_values(df: DataFrame) -> DataFrame:
    return df.withColumns({
        **{f"{s}_league_ev": ev(f"{s}_league_rate", _PRICE_OF[s]) for s in SIDES},
        **{f"{s}_all_ev": ev(f"{s}_all_rate", _PRICE_OF[s]) for s in SIDES},
    })


def distinct_markets(markets: DataFrame, columns: list[str],
                     count_col: str = "listed") -> DataFrame:
    """One row per distinct combination of `columns` with the number of copies."""
    return markets.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_col))


def market_analysis(markets: DataFrame, results: DataFrame,
                    as_of: _dt.datetime = config.DEFAULT_AS_OF,
                    rules: RuleSet = ANALYSIS_RULES) -> DataFrame:
    """The 34-column analysis of every open market, identical markets collapsed.

    Columns follow `MARKET_ANALYSIS_COLUMNS`: identity and prices; league and
    overall games, hits and rate per side; six expected values; the round.
    """
    return analysis_from_buckets(markets, odds_buckets(results, rules), as_of)


def analysis_from_buckets(markets: DataFrame, buckets: DataFrame, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """`market_analysis` from the `odds_buckets` of the history."""
    lookup = price_lookup(buckets, zero_price_fanout=True)
    markets_n = distinct_markets(open_markets(markets, as_of), ANALYSIS_MARKET_COLUMNS)
    out = lookup_hit_stats(markets_n, lookup, ANALYSIS_MARKET_COLUMNS, multiplicity="listed")
    return add_expected_values(out).select(*MARKET_ANALYSIS_COLUMNS)


def _wide_hit_stats(markets: DataFrame, results: DataFrame, as_of: _dt.datetime,
                    zero_price_fanout: bool = False) -> DataFrame:
    lookup = price_lookup(odds_buckets(results), zero_price_fanout, pool_copies=False)
    markets_n = distinct_markets(open_markets(markets, as_of), ANALYSIS_MARKET_COLUMNS)
    return lookup_hit_stats(markets_n, lookup, ANALYSIS_MARKET_COLUMNS, multiplicity="listed")


def _side_rows(wide: DataFrame, scopes: tuple[str, ...]) -> DataFrame:
    per_side = [
        F.struct(
            F.lit(side).alias("side"),
            F.lit(scope).alias("scope"),
            F.col(_PRICE_OF[side]).alias("odds"),
            F.col(f"{side}_{scope}_games").alias("games"),
            F.col(f"{side}_{scope}_hits").alias("hits"),
            F.col(f"{side}_{scope}_rate").alias("rate"),
        )
        for scope in scopes for side in SIDES
    ]
    return wide.select("round", "game_number", "league", "sport_type", "bet_option",
                       "home_team", "away_team", F.inline(F.array(*per_side)))


_LONG_COLUMNS = ["round", "game_number", "league", "sport_type", "bet_option",
                 "home_team", "away_team", "side", "odds", "games", "hits", "rate"]


def league_hit_stats(markets: DataFrame, results: DataFrame,
                     as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per distinct open market and side: games, hits, rate of its own league's
    bucket at that side's exact price (NULL without one; draw guarded). A win or
    lose price of 0 also takes the buckets of the other sides, each figure the
    largest."""
    return _side_rows(_wide_hit_stats(markets, results, as_of, zero_price_fanout=True), ("league",)).select(*_LONG_COLUMNS)


def overall_hit_stats(markets: DataFrame, results: DataFrame,
                      as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per distinct open market and side: games and hits pooled across all
    leagues of its sport at that price (times the market's multiplicity) and
    the pooled rate."""
    return _side_rows(_wide_hit_stats(markets, results, as_of), ("all",)).select(*_LONG_COLUMNS)


def expected_value(markets: DataFrame, results: DataFrame,
                   as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Expected value per open market, side and scope from the rounded rates."""
    rows = _side_rows(_wide_hit_stats(markets, results, as_of, zero_price_fanout=True), ("league", "all"))
    return rows.select("round", "game_number", "league", "sport_type", "bet_option",
                       "home_team", "away_team", "side", "scope", "odds", "rate",
                       ev("rate", "odds").alias("ev"))
