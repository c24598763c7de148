"""Reports over issued picks: user performance, daily volumes, bettor counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith import config
from oddsmith.functions.columns import ci_key, ratio


def settled_picks(picks: DataFrame) -> DataFrame:
    """Picks that hit, missed or were cancelled."""
    return picks.filter(F.col("pick_result").isin(config.PICK_HIT, config.PICK_MISS, config.PICK_CANCELLED))


def flat_stake_profit() -> Column:
    """What a settled pick earns at a stake of 1: its selected price minus 1 for
    a hit (null without one), -1 for a miss, 0 for a cancellation."""
    price = (F.when(F.col("selection") == config.SELECT_WIN, F.col("odds_win"))
             .when(F.col("selection") == config.SELECT_LOSE, F.col("odds_lose")))
    return (F.when(F.col("pick_result") == config.PICK_HIT, price - F.lit(1))
            .when(F.col("pick_result") == config.PICK_MISS, F.lit(-1)).otherwise(F.lit(0)))


def user_pick_performance(picks: DataFrame) -> DataFrame:
    """Per user over settled picks: hits, misses, cancels, hit rate and flat-stake
    profit (a hit earns its selected price minus 1, a miss loses 1)."""
    settled = settled_picks(picks)
    is_hit = F.col("pick_result") == config.PICK_HIT
    is_miss = F.col("pick_result") == config.PICK_MISS
    agg = settled.groupBy("user_id").agg(
        F.count_if(is_hit).alias("hits"),
        F.count_if(is_miss).alias("misses"),
        F.count_if(F.col("pick_result") == config.PICK_CANCELLED).alias("cancels"),
        F.sum(F.when(is_hit, flat_stake_profit())).alias("_won"),
    )
    return agg.select(
        "user_id", "hits", "misses", "cancels",
        ratio("hits", F.col("hits") + F.col("misses"), 4).cast("decimal(6,4)").alias("hit_rate"),
        (F.coalesce(F.col("_won"), F.lit(0)) - F.col("misses")).cast("decimal(14,2)").alias("profit"),
    )


def daily_pick_summary(picks: DataFrame) -> DataFrame:
    """Per day of issue and product: picks issued, settled (hit or miss), hits
    and hit rate."""
    settled = F.col("pick_result").isin(config.PICK_HIT, config.PICK_MISS)
    hits = F.col("pick_result") == config.PICK_HIT
    return (picks.groupBy(F.to_date("create_dt").alias("day"), "prod_id")
            .agg(F.count(F.lit(1)).alias("issued"),
                 F.count_if(settled).alias("settled"),
                 F.count_if(hits).alias("hits"))
            .withColumn("hit_rate", F.when(F.col("settled") > 0,
                                           F.col("hits") / F.col("settled"))))


def approx_distinct_bettors(picks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users holding picks per league and option.

    HyperLogLog++ sketches merge across partitions, so one very popular
    market costs the same memory as any other.
    """
    return (picks.groupBy("league", "bet_option")
            .agg(F.approx_count_distinct("user_id", rsd).alias("users")))


EXPOSURE_KEY = ["year", "round", "game_number", "league", "sport_type", "bet_option", "selection"]


def pick_exposure(picks: DataFrame, markets: DataFrame) -> DataFrame:
    """Pending picks concentrated on one market and selection.

    Per market key and selection (compared ignoring case and trailing spaces,
    reported in that compared form): pending picks, distinct users, distinct
    purchases, units, and the latest deadline of the matching offered market
    (NULL when it is not on offer). Markets with many pending picks are where
    one result settles, refunds or pays most at once.

    Distinct users and purchases are counted in two aggregation steps (first
    per key and user or purchase, then per key), each partially combined, so
    a market held by a third of all users never gathers its rows in one task.
    """
    keyed = picks.filter(F.col("pick_result") == config.PICK_PENDING).select(
        *[ci_key(c).alias(c) for c in EXPOSURE_KEY], "user_id", "pay_id", "pick_units")
    per_purchase = keyed.groupBy(*EXPOSURE_KEY, "user_id", "pay_id").agg(
        F.count(F.lit(1)).alias("_picks"), F.sum("pick_units").alias("_units"))
    per_user = per_purchase.groupBy(*EXPOSURE_KEY, "user_id").agg(
        F.sum("_picks").alias("_picks"), F.sum("_units").alias("_units"),
        F.count("pay_id").alias("_purchases"))
    totals = per_user.groupBy(*EXPOSURE_KEY).agg(
        F.sum("_picks").alias("pending"),
        F.count("user_id").alias("users"),
        F.sum("_purchases").alias("purchases"),
        F.sum("_units").alias("units"))
    market_key = EXPOSURE_KEY[:-1]
    offered = (markets.select(*[ci_key(c).alias(c) for c in market_key], "deadline_date")
               .groupBy(*market_key).agg(F.max("deadline_date").alias("deadline")))
    return totals.join(offered, market_key, "left").select(
        *EXPOSURE_KEY, "pending", "users", "purchases", "units", "deadline")
