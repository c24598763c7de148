"""Pick issuing: quotas, signals, candidates, the seeded draw, new pick rows.

A paying user holds purchases; each purchase of a product may receive up to
the product's quota of picks. Signals come from the market analysis. A
candidate pairs a purchase that still has quota with a signal whose price
meets the product's minimum odds; candidates the user already holds are
dropped, and one candidate is drawn by a seeded hash so a run is reproducible.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddsmith import config
from oddsmith.functions.columns import ci_key, ts_literal
from oddsmith.functions.digests import smallest_pairs
from oddsmith.schemas import ODDS, PICK_COLUMNS

PURCHASE_KEY = ["pay_id", "user_id", "prod_id"]
SIGNAL_COLUMNS = ["round", "game_number", "league", "sport_type", "bet_option",
                  "home_team", "away_team", "odds_win", "odds_draw", "odds_lose",
                  "selection", "selected_odds"]
CANDIDATE_COLUMNS = ["pay_id", "user_id", "prod_id", "round", "game_number", "league",
                     "sport_type", "bet_option", "home_team", "away_team", "selection",
                     "selected_odds"]
DRAW_KEY = ["pay_id", "round", "game_number", "league", "sport_type", "bet_option", "selection"]


def paid_payments(payments: DataFrame,
                  min_pay_id_exclusive: int | None = config.MIN_PAY_ID_EXCLUSIVE) -> DataFrame:
    """Payments whose status is PAID (case and trailing spaces ignored)."""
    cond = ci_key("status") == "paid"
    if min_pay_id_exclusive is not None:
        cond = cond & (F.col("pay_id") > min_pay_id_exclusive)
    return payments.filter(cond)


def pick_usage(picks: DataFrame) -> DataFrame:
    """Per purchase (pay_id, user_id, prod_id): picks issued with a selection,
    those refunded (a miss, or a cancelled game), and the largest sequence."""
    selected = F.col("selection").isNotNull()
    refunded = selected & (F.coalesce(F.col("pick_result") == config.PICK_MISS, F.lit(False))
                           | F.coalesce(F.col("game_result") == config.RESULT_CANCELLED, F.lit(False)))
    return picks.groupBy(*PURCHASE_KEY).agg(
        F.count_if(selected).alias("issued"),
        F.count_if(refunded).alias("refunded"),
        F.max(F.when(selected, F.col("pick_seq"))).alias("max_seq"),
    )


def purchase_quota_ledger(payments: DataFrame, products: DataFrame, picks: DataFrame,
                          min_pay_id_exclusive: int | None = None) -> DataFrame:
    """Per paid purchase: quota, issued, refunded, remaining under both rules,
    next sequence number, and the product's minimum odds."""
    usage = pick_usage(picks)
    prods = products.select("prod_id", F.col("pick_cnt").alias("_quota"), "pick_mp")
    return (
        paid_payments(payments, min_pay_id_exclusive)
        .select(*PURCHASE_KEY)
        .join(prods, "prod_id", "left")
        .join(usage, PURCHASE_KEY, "left")
        .select(
            *PURCHASE_KEY, "pick_mp",
            F.coalesce(F.col("_quota").cast("bigint"), F.lit(0).cast("bigint")).alias("quota"),
            F.coalesce("issued", F.lit(0).cast("bigint")).alias("issued"),
            F.coalesce("refunded", F.lit(0).cast("bigint")).alias("refunded"),
            (F.coalesce("max_seq", F.lit(0)) + 1).cast("int").alias("next_seq"),
        )
        .withColumn("remaining_v1", F.col("quota") - F.col("issued"))
        .withColumn("remaining_v2", F.col("quota") - F.col("issued") + F.col("refunded"))
    )


def remaining_quota(payments: DataFrame, products: DataFrame, picks: DataFrame,
                    policy: str = "v1",
                    min_pay_id_exclusive: int = config.MIN_PAY_ID_EXCLUSIVE) -> DataFrame:
    """Purchases that may still receive picks under `policy`.

    v1: quota minus every pick issued with a selection.
    v2: misses and cancellations are refunded and do not use quota.
    """
    ledger = purchase_quota_ledger(payments, products, picks, min_pay_id_exclusive)
    if policy == "v1":
        used, remaining = F.col("issued"), F.col("remaining_v1")
    elif policy == "v2":
        used, remaining = F.col("issued") - F.col("refunded"), F.col("remaining_v2")
    else:
        raise ValueError(f"unknown policy {policy!r}")
    return (ledger.withColumn("used", used).withColumn("remaining", remaining)
            .filter(F.col("remaining") > 0))


def pick_signals(analysis: DataFrame, band=config.PICK_BAND,
                 options=config.PICKABLE_OPTIONS, also: list[str] | None = None) -> DataFrame:
    """Analysed markets whose league win (else lose) rate lies in the band,
    with the columns `also` of the analysis."""
    lo, hi = F.lit(band[0]), F.lit(band[1])
    selection = (
        F.when(F.col("win_league_rate").between(lo, hi), F.lit(config.SELECT_WIN))
        .when(F.col("lose_league_rate").between(lo, hi), F.lit(config.SELECT_LOSE))
    )
    picked = analysis.filter(F.col("bet_option").isin(list(options))).withColumn("selection", selection)
    return (picked.filter(F.col("selection").isNotNull())
            .withColumn("selected_odds",
                        F.when(F.col("selection") == config.SELECT_WIN, F.col("odds_win"))
                        .otherwise(F.col("odds_lose")).cast(ODDS))
            .select(*SIGNAL_COLUMNS, *(also or [])))


PAIRS_PER_TASK = 20_000_000
#: Where the pairs are counted, not estimated: a few seconds' work.
COUNTED_PAIRS_PER_TASK = 5_000_000
MAX_PAIR_TASKS = 100_000


def pair_partitions(purchases_bound: int, signals_bound: int, minimum: int,
                    pairs_per_task: int = PAIRS_PER_TASK) -> int:
    """How many tasks should form the candidate pairs: enough that none forms
    more than `pairs_per_task`, given upper bounds on purchases and signals,
    and never fewer than `minimum`. Beyond `MAX_PAIR_TASKS` tasks grow longer
    instead, since a scheduler can't hold any number of them."""
    estimate = max(purchases_bound, 0) * max(signals_bound, 0)
    return max(minimum, min(MAX_PAIR_TASKS, -(-estimate // pairs_per_task)))


def pair_partitions_for(payments: DataFrame, markets: DataFrame,
                        as_of: _dt.datetime = config.DEFAULT_AS_OF,
                        options=config.PICKABLE_OPTIONS) -> int:
    """`pair_partitions` from two filtered scans: paid payments bound the
    purchases with quota, and open markets of a pickable option bound the
    signals. Neither count needs the history or a shuffle."""
    spark = payments.sparkSession
    minimum = int(spark.conf.get("spark.sql.shuffle.partitions"))
    purchases = paid_payments(payments).count()
    open_pickable = markets.filter(
        (F.col("deadline_date") > ts_literal(as_of)) & F.col("bet_option").isin(list(options))).count()
    return pair_partitions(purchases, open_pickable, minimum)


def count_pairs(quota: DataFrame, products: DataFrame, signals: DataFrame, max_min_odds=config.MAX_MIN_ODDS) -> int:
    """How many `pick_candidates` there are, counted per product without forming them."""
    catalogue = products.filter(F.col("pick_mp") < F.lit(max_min_odds)).select("prod_id", "pick_mp")
    admitted = (catalogue.join(signals.select("selected_odds"), F.col("pick_mp") <= F.col("selected_odds"))
                .groupBy("prod_id").agg(F.count("*").alias("_signals")))
    asking = quota.groupBy("prod_id").agg(F.count("*").alias("_purchases"))
    return asking.join(admitted, "prod_id").agg(F.sum(F.col("_purchases") * F.col("_signals"))).first()[0] or 0


def pair_tasks(quota: DataFrame, products: DataFrame, signals: DataFrame) -> int:
    """`pair_partitions` for the pairs there are. Reads stored frames, where `pair_partitions_for` only estimates."""
    return pair_partitions(count_pairs(quota, products, signals), 1, _default_spread(quota), COUNTED_PAIRS_PER_TASK)


def pick_candidates(quota: DataFrame, products: DataFrame, signals: DataFrame,
                    max_min_odds=config.MAX_MIN_ODDS, held: DataFrame | None = None,
                    spread: int | None = None) -> DataFrame:
    """Pairs of purchase with quota left and signal whose price meets the
    product's minimum odds (which must be below `max_min_odds`).

    Products form a fixed, small catalogue, so signals are first matched to
    the products they qualify for (a nested loop over the catalogue only) and
    purchases then meet them through an equi-join; no purchase-by-signal nested
    loop is planned. Purchases and signals are each cut into blocks, and a task
    joins one block of either side within a product. So a product or a user
    holding a third of all purchases spreads over many tasks, whether or not
    the signals are small enough to be broadcast.

    With `held` (from `held_signal_keys` with the same `spread`), each purchase
    first receives its user's held keys, and each of its copies keeps those of
    its own block of signals. Pairs the user already holds are dropped as they
    are formed: the pairs are produced, filtered and consumed within one task
    and are never shuffled, which matters because their number is purchases
    times signals.
    """
    catalogue = products.filter(F.col("pick_mp") < F.lit(max_min_odds)).select(
        "prod_id", F.col("pick_mp").alias("_min_odds"))
    product_signals = catalogue.join(signals, F.col("_min_odds") <= F.col("selected_odds"))
    purchases = quota.select(*PURCHASE_KEY, *[c for c in ("next_seq",) if c in quota.columns])
    if held is not None:
        purchases = (purchases.withColumn("_user_key", ci_key("user_id"))
                     .join(held, "_user_key", "left").drop("_user_key"))
    spread = spread or _default_spread(quota)
    blocks = _blocks(spread)
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    key = ["prod_id", "_purchase_block", "_signal_block"]
    copies = purchases.withColumn("_purchase_block", _block(F.col("pay_id"), blocks)).withColumn("_signal_block", every_block)
    if held is not None:
        copies = copies.withColumn("_held", F.try_element_at("_held", F.col("_signal_block")))
    blocked = copies.repartition(spread, *key)
    offered = (product_signals.drop("_min_odds").withColumn("_signal_block", _block(held_key(), blocks))
               .withColumn("_purchase_block", every_block).repartition(spread, *key))
    pairs = blocked.join(offered, key).drop("_purchase_block", "_signal_block")
    if held is not None:
        owned = F.coalesce(F.array_contains(F.col("_held"), held_key()), F.lit(False))
        pairs = pairs.filter(~owned).drop("_held")
    return pairs


def _default_spread(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _blocks(spread: int) -> int:
    """Blocks on either side of the pairs, so that about `spread` tasks share them (see `pair_partitions_for`)."""
    return math.isqrt(max(spread, 1) - 1) + 1


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


HELD_PARTS = ["round", "game_number", "league", "sport_type", "bet_option", "selection"]


def held_key() -> Column:
    """The market-and-selection key a user may hold, compared ignoring case
    and trailing spaces."""
    return F.struct(*[ci_key(p).alias(p) for p in HELD_PARTS])


def held_keys(picks: DataFrame, year: str = config.PICK_YEAR) -> DataFrame:
    """User and key (`_user_key`, `_key`) of every pick of `year`; a NULL part never matches, so such picks are left out."""
    present = F.col("user_id").isNotNull()
    for p in HELD_PARTS:
        present = present & F.col(p).isNotNull()
    return (picks.filter((ci_key("year") == ci_key(F.lit(year))) & present)
            .select(ci_key("user_id").alias("_user_key"), held_key().alias("_key")))


def held_signals(picks: DataFrame, signals: DataFrame, year: str = config.PICK_YEAR) -> DataFrame:
    """The `held_keys` among the current signals, each once per user."""
    signal_keys = signals.select(held_key().alias("_key")).distinct()
    return held_keys(picks, year).join(signal_keys, "_key", "left_semi").select("_user_key", "_key").distinct()


def held_signal_keys(picks: DataFrame, signals: DataFrame, year: str = config.PICK_YEAR,
                     spread: int | None = None) -> DataFrame:
    """Per user (case and trailing spaces ignored): the signal keys the user
    already holds, from any purchase and whatever the pick's result, by the
    block of signals that `pick_candidates` puts them in.

    Only picks of `year` whose key parts are all present can match (a NULL
    part never matches), and only keys among the current signals matter, so
    each user's list holds at most one entry per signal, however many picks
    the user has.
    """
    return (held_signals(picks, signals, year)
            .groupBy("_user_key", _block(F.col("_key"), _blocks(spread or _default_spread(picks))).alias("_at"))
            .agg(F.collect_list("_key").alias("_keys"))
            .groupBy("_user_key").agg(F.map_from_entries(F.collect_list(F.struct("_at", "_keys"))).alias("_held")))


def open_candidates(quota: DataFrame, products: DataFrame, signals: DataFrame,
                    picks: DataFrame, year: str = config.PICK_YEAR,
                    max_min_odds=config.MAX_MIN_ODDS, spread: int | None = None) -> DataFrame:
    """Candidates the user does not already hold: `pick_candidates` less
    `exclude_issued`, computed without shuffling the pairs."""
    held = held_signal_keys(picks, signals, year, spread)
    return pick_candidates(quota, products, signals, max_min_odds, held=held, spread=spread)


def exclude_issued(candidates: DataFrame, picks: DataFrame,
                   year: str = config.PICK_YEAR) -> DataFrame:
    """Candidates the user does not already hold (same market and selection,
    from any purchase, whatever its result). Text compares ignoring case and
    trailing spaces; a NULL part never matches.

    An anti join for any frame of candidates; `open_candidates` gives the
    same rows for purchases and signals without moving the pairs.
    """
    parts = ["round", "game_number", "league", "sport_type", "bet_option", "selection"]
    names = ["_h_user"] + [f"_h_{p}" for p in parts]
    held = (picks.filter(ci_key("year") == ci_key(F.lit(year)))
            .select(ci_key("user_id").alias("_h_user"),
                    *[ci_key(p).alias(f"_h_{p}") for p in parts]))
    keyed = candidates.withColumns(
        {"_h_user": ci_key("user_id"), **{f"_h_{p}": ci_key(p) for p in parts}})
    return keyed.join(held, names, "left_anti").drop(*names)


def draw_digest(seed: str) -> Column:
    """md5 hex digest of seed|pay_id|round|game_number|league|sport|option|selection."""
    parts = [F.lit(seed)] + [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in DRAW_KEY]
    return F.md5(F.concat_ws("|", *parts))


def draw_pick(candidates: DataFrame, seed: str) -> DataFrame:
    """The one candidate with the smallest seeded digest (ties by the key).

    A top-1 across partitions: each task keeps its own best row and only those
    rows meet, so the draw never gathers the candidates in one place.
    """
    order = ["_digest", *DRAW_KEY, "home_team", "away_team", "selected_odds"]
    return (candidates.withColumn("_digest", draw_digest(seed))
            .orderBy(*order).limit(1).drop("_digest"))


def new_pick_rows(chosen: DataFrame, picks: DataFrame,
                  as_of: _dt.datetime = config.DEFAULT_AS_OF,
                  year: str = config.PICK_YEAR,
                  pick_seq: Column | None = None,
                  position: Column | None = None) -> DataFrame:
    """25-column pending pick rows for chosen candidates.

    Ids continue after the largest existing id (a scalar subquery over picks);
    `position` (1, 2, ...) numbers several chosen rows, default 1.
    """
    max_id = picks.select(F.coalesce(F.max("pick_id"), F.lit(0).cast("bigint"))).scalar()
    now = ts_literal(as_of)
    pos = position if position is not None else F.lit(1)
    cols = {
        "pick_id": (max_id + pos).cast("bigint"),
        "pay_id": F.col("pay_id").cast("bigint"),
        "user_id": F.col("user_id"),
        "prod_id": F.col("prod_id").cast("bigint"),
        "pick_seq": (pick_seq if pick_seq is not None else F.lit(1)).cast("int"),
        "pick_units": F.lit(1).cast("int"),
        "pay_status": F.lit("PAID"),
        "year": F.lit(year),
        "round": F.col("round"),
        "game_number": F.col("game_number"),
        "league": F.col("league"),
        "sport_type": F.col("sport_type"),
        "bet_option": F.col("bet_option"),
        "odds_win": F.col("odds_win").cast(ODDS),
        "odds_draw": F.col("odds_draw").cast(ODDS),
        "odds_lose": F.col("odds_lose").cast(ODDS),
        "home_team": F.col("home_team"),
        "away_team": F.col("away_team"),
        "selection": F.col("selection"),
        "pick_result": F.lit(config.PICK_PENDING),
        "flag": F.lit("N"),
        "create_dt": now,
        "update_dt": now,
        "game_date": F.lit(None).cast("timestamp_ntz"),
        "game_result": F.lit(None).cast("string"),
    }
    return chosen.select(*[cols[c].alias(c) for c in PICK_COLUMNS])


def one_per_user(candidates: DataFrame, seed: str) -> DataFrame:
    """For every user, the candidate with the smallest seeded digest.

    A grouped minimum of a struct: partial aggregation keeps one row per user
    per task before the shuffle, so a user with very many candidates costs no
    more shuffle than any other.
    """
    # Ties on the digest are broken as in `draw_pick`: the key, the teams,
    # the selected price; the remaining columns only ride along.
    order = [*DRAW_KEY, "home_team", "away_team", "selected_odds"]
    payload = [c for c in candidates.columns if c not in ("user_id", "_digest", *order)]
    best = F.min(F.struct(F.col("_digest"), *[F.col(c) for c in order],
                          *[F.col(c) for c in payload]))
    return (candidates.withColumn("_digest", draw_digest(seed))
            .groupBy("user_id").agg(best.alias("_best"))
            .select("user_id", "_best.*"))


def digest_prefix(digest: Column) -> Column:
    """The first 15 hex digits of a digest as a number: ordered like the
    digests themselves wherever those 60 bits differ."""
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def contenders(quota: DataFrame, products: DataFrame, signals: DataFrame, held: DataFrame, seed: str,
               max_min_odds=config.MAX_MIN_ODDS, spread: int | None = None,
               between: tuple[int, int] | None = None) -> DataFrame:
    """The `open_candidates` that can win a draw: of every purchase, those with
    the smallest digests in each block of signals. Or, with `between`, all whose
    digest starts with a 32-bit number from its first up to before its second.

    Every candidate's digest is computed, but the pairs never become rows: a
    task gets a block of purchases and one of signals, hashes their pairs in
    arrays and returns the few that count. `held` comes from `held_signals`.
    """
    spread = spread or _default_spread(quota)
    # There are far more purchases than signals, so they are cut finer.
    signal_blocks = math.isqrt(spread // 32) + 1
    purchase_blocks = -(-spread // signal_blocks)
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    text = lambda columns: [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    catalogue = products.filter(F.col("pick_mp") < F.lit(max_min_odds)).select("prod_id", F.col("pick_mp").cast("double").alias("_least"))
    columns = [*PURCHASE_KEY, *[c for c in ("next_seq",) if c in quota.columns]]
    purchases = quota.join(catalogue, "prod_id").select(
        *columns, "_least", ci_key("user_id").alias("_user_key"), _block(F.col("pay_id"), purchase_blocks).alias("_purchase_block"),
        F.concat_ws("|", F.lit(seed), *text(DRAW_KEY[:1]), F.lit("")).cast("binary").alias("_beginning"))
    asking = purchases.withColumn("_held", F.lit(None).cast("string")).withColumn("_signal_block", every(signal_blocks))
    owned = (purchases.select("_user_key", "_purchase_block").distinct().join(held, "_user_key")
             .select("_user_key", "_purchase_block", _block(F.col("_key"), signal_blocks).alias("_signal_block"),
                     F.to_json("_key").alias("_held")))
    offered = signals.filter("selected_odds IS NOT NULL").select(
        *SIGNAL_COLUMNS, F.col("selected_odds").cast("double").alias("_price"), F.to_json(held_key()).alias("_key"),
        F.concat_ws("|", *text(DRAW_KEY[1:])).cast("binary").alias("_ending"),
        _block(held_key(), signal_blocks).alias("_signal_block"), every(purchase_blocks).alias("_purchase_block"))
    key = ["_purchase_block", "_signal_block"]
    left, right = (df.repartition(spread, *key).groupBy(*key) for df in (asking.unionByName(owned, allowMissingColumns=True), offered))
    schema = quota.select(*columns).schema.fields + signals.select(*SIGNAL_COLUMNS).schema.fields

    def smallest(purchases, signals):
        return smallest_pairs(purchases, signals, between)

    return left.cogroup(right).applyInArrow(smallest, StructType(schema))


def draw_per_user(quota: DataFrame, products: DataFrame, signals: DataFrame,
                  picks: DataFrame, seed: str, year: str = config.PICK_YEAR,
                  max_min_odds=config.MAX_MIN_ODDS, spread: int | None = None,
                  held: DataFrame | None = None,
                  store: Callable[[DataFrame], DataFrame] = lambda df: df.checkpoint()) -> DataFrame:
    """`one_per_user` over `open_candidates`, without forming a row per pair.

    The `contenders` are stored by `store` and reduced in two passes. The first
    finds each user's smallest digest prefix, a hash aggregate of one number
    per user. The second takes the exact minimum (full digest, then the tie
    columns) of the rows that reach it: the winner and, rarely, rows sharing
    its 60-bit prefix. So only those are sorted. `held` defaults to
    `held_signals`; pass a stored frame to read the picks only once.
    """
    held = held if held is not None else held_signals(picks, signals, year)
    return best_of_users(store(contenders(quota, products, signals, held, seed, max_min_odds, spread)), seed)


def best_of_users(candidates: DataFrame, seed: str) -> DataFrame:
    """`one_per_user` that sorts only rows with their user's smallest digest prefix. Reads `candidates` twice."""
    prefix = digest_prefix(draw_digest(seed))
    first = candidates.groupBy("user_id").agg(F.min(prefix).alias("_best_prefix")).withColumnRenamed("user_id", "_u")
    survivors = (candidates.join(first, candidates["user_id"].eqNullSafe(F.col("_u")))
                 .filter(prefix == F.col("_best_prefix")).drop("_u", "_best_prefix"))
    return one_per_user(survivors, seed)


def dense_positions(df: DataFrame, order: list[str], digest_col: str = "_digest",
                    prefix_chars: int = 3) -> DataFrame:
    """Add `position` = 1, 2, ... in `order` (which must start with the hex digest).

    Rows are numbered inside buckets named by the digest's first hex characters,
    and each bucket is offset by the row count of the buckets before it. The
    bucket table has at most 16**prefix_chars rows; md5 spreads rows evenly over
    buckets, so no single task numbers more than its share. `df` is read twice
    (counts and positions), so pass a stored or checkpointed frame when it is
    expensive to compute.
    """
    from pyspark.sql import Window

    bucket = F.substring(F.col(digest_col), 1, prefix_chars)
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    in_bucket = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (with_bucket.withColumn("_rank", in_bucket)
            .join(offsets, "_bucket")
            .withColumn("position", F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rank"))
            .drop("_bucket", "_rank", "_offset"))
