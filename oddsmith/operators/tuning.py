"""The pick rule's rate band and lowest price, chosen month by month from the past."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmith import config
from oddsmith.operators.backtest import judged_markets

#: Lower ends of the rate band and lowest prices to choose from.
LOWS = [Decimal(n) / 100 for n in range(50, 100, 5)]
LEAST_PRICES = [Decimal(p) for p in ("1.00", "1.20", "1.50", "1.80", "2.00")]


def tune_pick_rule(results: DataFrame, lows: list[Decimal] = LOWS, least_prices: list[Decimal] = LEAST_PRICES,
                   high: Decimal = config.PICK_BAND[1], usual: tuple[Decimal, Decimal] = (config.PICK_BAND[0], Decimal(1))) -> DataFrame:
    """Per month: the rule that earned most in all earlier months, and what it then earned.

    A rule picks the win side if its rate lies from `low` to `high` and its
    price is `min_odds` or more, else the lose side on the same terms. Ties go
    to the smaller `low`, then the smaller `min_odds`; the first month has the
    `usual` rule, which must be among those to choose from and whose profit
    comes along as `base_profit`.

    Markets alike in rates, prices and result are counted together before
    every rule is tried on them, and only totals per month and rule are shuffled.
    """
    alike = (judged_markets(results)
             .groupBy(F.trunc("day", "month").alias("month"), "_win_rate", "_lose_rate", "odds_win", "odds_lose", "result")
             .agg(F.sum("markets").alias("markets")))
    tried = (alike.withColumn("low", F.explode(F.array(*[F.lit(x).cast("decimal(3,2)") for x in lows])))
             .withColumn("min_odds", F.explode(F.array(*[F.lit(x).cast("decimal(8,2)") for x in least_prices]))))

    def admits(side: str):
        return F.col(f"_{side}_rate").between(F.col("low"), F.lit(high)) & (F.col(f"odds_{side}") >= F.col("min_odds"))

    side = F.when(admits("win"), config.SELECT_WIN).when(admits("lose"), config.SELECT_LOSE)
    price = F.when(F.col("side") == config.SELECT_WIN, F.col("odds_win")).otherwise(F.col("odds_lose"))
    gain = (F.when(F.col("side").isNull() | (F.col("result") == config.RESULT_CANCELLED), 0)
            .when(F.col("result") == F.col("side"), price - 1).otherwise(-1))
    monthly = tried.withColumn("side", side).groupBy("month", "low", "min_odds").agg(
        F.sum(F.when(F.col("side").isNotNull(), F.col("markets")).otherwise(0)).alias("picks"),
        F.sum(gain * F.col("markets")).cast("decimal(14,2)").alias("profit"))

    earlier = Window.partitionBy("low", "min_odds").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    is_usual = (F.col("low") == F.lit(usual[0])) & (F.col("min_odds") == F.lit(usual[1]))
    # In the first month no rule has a past; then the usual one comes first.
    ranked = monthly.withColumn("_past", F.sum("profit").over(earlier)).withColumn(
        "_order", F.struct((F.col("_past").isNull() & ~is_usual).alias("later"), (-F.col("_past")).alias("loss"), "low", "min_odds"))
    best = F.min_by(F.struct("low", "min_odds", "picks", "profit"), "_order")
    return (ranked.groupBy("month").agg(best.alias("best"), F.max(F.when(is_usual, F.col("profit"))).alias("base_profit"))
            .select("month", "best.*", "base_profit"))
