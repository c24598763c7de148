"""Profiles of the market history and of the offered markets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith import config
from oddsmith.functions.rules import ANALYSIS_RULES, RuleSet, recognised_expr
from oddsmith.schemas import MARKET_KEY, PRICES, ODDS


def market_multiplicity(markets: DataFrame) -> DataFrame:
    """Distinct offered markets (all columns equal, NULL equal to NULL) with the
    number of identical rows; only the key and prices are reported."""
    return (markets.groupBy(*markets.columns).agg(F.count(F.lit(1)).alias("listed"))
            .select(*MARKET_KEY, *PRICES, "listed"))


def result_value_profile(results: DataFrame, rules: RuleSet = ANALYSIS_RULES) -> DataFrame:
    """Rows per (option, raw result) and whether any rule recognises the value."""
    counted = results.groupBy("bet_option", "game_result").agg(F.count(F.lit(1)).alias("rows"))
    recognised = recognised_expr(
        rules, F.col("game_result"), F.col("bet_option"),
        (config.RESULT_CANCELLED, config.RESULT_NOT_PLAYED))
    return counted.withColumn("recognised", recognised)


def odds_calibration(results: DataFrame) -> DataFrame:
    """Implied chance (mean of 1 / price) against observed win frequency, per
    sport, option and 0.1-wide win-price band, over decided win/lose rows."""
    decided = results.filter((F.col("odds_win") > 0)
                             & F.col("game_result").isin("승", "패"))
    band = (F.floor(F.col("odds_win") * 10) / 10).cast("decimal(8,1)")
    return (
        decided.groupBy("sport_type", "bet_option", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("games"),
             F.count_if(F.col("game_result") == "승").alias("wins"),
             F.avg(F.lit(1.0) / F.col("odds_win").cast("double")).alias("implied"))
        .withColumn("observed", F.col("wins") / F.col("games"))
        .select("sport_type", "bet_option", "band", "games", "wins", "observed", "implied")
    )


def approx_price_quantiles(results: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile win price per sport and option.

    Uses a mergeable quantile sketch (rank error about 1/accuracy), so groups
    of any size are summarised without sorting or collecting them.
    """
    q = F.percentile_approx("odds_win", [0.5, 0.9], accuracy)
    return (results.filter(F.col("odds_win") > 0)
            .groupBy("sport_type", "bet_option").agg(q.alias("q"))
            .select("sport_type", "bet_option",
                    F.col("q")[0].cast(ODDS).alias("p50"),
                    F.col("q")[1].cast(ODDS).alias("p90")))


def underdog_win_rate(results: DataFrame) -> DataFrame:
    """How often the longer-priced side wins, per sport, league and option.

    Over decided rows (result exactly 승 or 패) with both a positive win and a
    positive lose price that differ: the underdog is the side with the higher
    price, and it won when the result names that side. A low rate in a league
    means its prices rank the sides well; a rate near one half means they
    hardly separate winners from losers. Repeated rows count as often as they
    occur, as everywhere in the history.
    """
    win, lose = F.col("odds_win"), F.col("odds_lose")
    decided = results.filter(
        F.col("game_result").isin(config.SELECT_WIN, config.SELECT_LOSE)
        & (win > 0) & (lose > 0) & (win != lose))
    underdog_won = (((win > lose) & (F.col("game_result") == config.SELECT_WIN))
                    | ((lose > win) & (F.col("game_result") == config.SELECT_LOSE)))
    return (
        decided.groupBy("sport_type", "league", "bet_option")
        .agg(F.count(F.lit(1)).alias("decided"), F.count_if(underdog_won).alias("underdog_wins"))
        .withColumn("underdog_rate", F.col("underdog_wins") / F.col("decided"))
    )
