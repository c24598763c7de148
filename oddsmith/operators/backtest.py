"""Replays over past days, each using only what was known before the day."""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmith import config
from oddsmith.functions.columns import ci_key, date_literal, ratio, strip_spaces
from oddsmith.functions.rules import ANALYSIS_RULES, FORECAST_RULES, MIDDLE_1, MIDDLE_5, RuleSet
from oddsmith.operators.forecast import win_percentage
from oddsmith.operators.odds import BUCKET_KEY, outcome_hits
from oddsmith.schemas import RATE


def rates_before_each_day(results: DataFrame, rules: RuleSet = ANALYSIS_RULES,
                          bucket: list[str] = BUCKET_KEY) -> DataFrame:
    """Hit rate of every price bucket from the rows of days before `day`.

    The history is summed per bucket and day first, so the running totals see
    one row per day of a bucket, however often its price was offered. Undated
    rows are left out; a bucket's first day has no rate.
    """
    dated = results.filter(F.col("game_date").isNotNull()).withColumn("day", F.to_date("game_date"))
    daily = (outcome_hits(dated, rules, keep=["sport_type", "bet_option", "league", "day"])
             .groupBy(*bucket, "day").agg(F.count(F.lit(1)).alias("_games"), F.count_if("rate_hit").alias("_hits")))
    before = Window.partitionBy(*bucket).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(*bucket, "day",
                        ratio(F.sum("_hits").over(before), F.sum("_games").over(before), 2).cast(RATE).alias("rate"))


def judged_markets(results: DataFrame, options=config.PICKABLE_OPTIONS) -> DataFrame:
    """Distinct past markets with both prices, counted as `markets` per day, prices and result.

    `_win_rate` and `_lose_rate` are those of the market's own league known before its day.
    """
    judged = (results.filter(F.col("bet_option").isin(list(options)) & F.col("game_date").isNotNull()
                             & (F.col("odds_win") > 0) & (F.col("odds_lose") > 0)
                             & (F.rtrim("game_result") != config.RESULT_NOT_PLAYED))
              .distinct()
              .groupBy("sport_type", "bet_option", "league", F.to_date("game_date").alias("day"),
                       "odds_win", "odds_lose", F.rtrim("game_result").alias("result"))
              .agg(F.count(F.lit(1)).alias("markets")))
    rates = rates_before_each_day(results)
    for side in ("win", "lose"):
        own = rates.filter(F.col("side") == side).drop("side").withColumnsRenamed(
            {"odds": f"odds_{side}", "rate": f"_{side}_rate"})
        judged = judged.join(own, ["sport_type", "bet_option", "league", "day", f"odds_{side}"], "left")
    return judged


def backtest_pick_rule(results: DataFrame, band=config.PICK_BAND, options=config.PICKABLE_OPTIONS,
                       period: Column | None = None) -> DataFrame:
    """Per month (or other `period` of the column `day`) and league: what the
    pick rule would have picked, and won or lost at flat stakes.

    Every distinct past market with both prices is judged once, from the rates
    of its own league known before its day. A win rate in `band` picks the win
    side, else a lose rate in it the lose side. A cancelled game returns the
    stake; any other result but the picked one loses it.
    """
    period = F.trunc("day", "month").alias("month") if period is None else period
    lo, hi = F.lit(band[0]), F.lit(band[1])
    judged = judged_markets(results, options)
    selection = (F.when(F.col("_win_rate").between(lo, hi), config.SELECT_WIN)
                 .when(F.col("_lose_rate").between(lo, hi), config.SELECT_LOSE))
    price = F.when(F.col("selection") == config.SELECT_WIN, F.col("odds_win")).otherwise(F.col("odds_lose"))
    cancelled, hit = F.col("result") == config.RESULT_CANCELLED, F.col("result") == F.col("selection")

    def total(condition):
        return F.sum(F.when(condition, F.col("markets")).otherwise(0))

    totals = (
        judged.withColumn("selection", selection).filter(F.col("selection").isNotNull())
        .groupBy(period, "league")
        .agg(F.sum("markets").alias("picks"), total(hit).alias("hits"), total(~hit & ~cancelled).alias("misses"),
             total(cancelled).alias("cancels"),
             F.sum(F.when(hit, (price - 1) * F.col("markets")).otherwise(0)).alias("_won")))
    return totals.select(
        totals.columns[0], "league", "picks", "hits", "misses", "cancels",
        ratio("hits", F.col("hits") + F.col("misses"), 4).cast("decimal(6,4)").alias("hit_rate"),
        (F.col("_won") - F.col("misses")).cast("decimal(14,2)").alias("profit"))


def backtest_confidence(results: DataFrame, samples: int = 4000, least_days: int = 30) -> DataFrame:
    """Per league: the pick rule's mean profit per hit or miss, and the interval
    that holds 95% of what other draws of the same days would have given.

    Each of `samples` draws takes as many days as there are, with repeats. They
    depend on the league's name only, so a rerun gives the same interval. A task
    gets one row per day of a league. Below `least_days` there is no interval.
    """
    daily = backtest_pick_rule(results, period=F.col("day")).withColumn("picks", F.col("hits") + F.col("misses")).filter("picks > 0")

    def interval(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        league, picks, profit, n = days["league"].iloc[0], days["picks"].to_numpy(), days["profit"].to_numpy(), len(days)
        low = high = None
        if n >= least_days:
            rng = np.random.default_rng(list((league or "").encode()))
            drawn = (rng.multinomial(n, np.full(n, 1 / n)) for _ in range(samples))
            low, high = np.quantile([times @ profit / (times @ picks) for times in drawn], [0.025, 0.975])
        return pd.DataFrame([(league, n, picks.sum(), profit.sum() / picks.sum(), low, high)],
                            columns=["league", "days", "picks", "mean_profit", "low", "high"])

    return (daily.select("league", "day", "picks", F.col("profit").cast("double").alias("profit")).groupBy("league")
            .applyInPandas(interval, "league string, days long, picks long, mean_profit double, low double, high double"))


#: Results that settle a forecast.
SCORED_RESULTS = ("승", "무", "패", "언더", "오버", *MIDDLE_1, *MIDDLE_5)


def past_slates(results: DataFrame, teams: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF.date()) -> DataFrame:
    """Distinct past markets that the forecast of their own day would have covered, with the home team."""
    slate = (results.filter((F.col("sport_type") == config.FORECAST_SPORT) & (F.col("league") == config.FORECAST_LEAGUE)
                            & ~F.col("bet_option").isin(list(config.FORECAST_EXCLUDED_OPTIONS)) & (F.col("odds_win") > 0)
                            & (F.to_date("game_date") < date_literal(as_of)))
             .distinct().withColumn("day", F.to_date("game_date")))
    named = teams.select("team_code", ci_key(strip_spaces("team_name")).alias("_team"))
    return slate.withColumn("_team", ci_key(strip_spaces("home_team"))).join(named, "_team").drop("_team")


def past_forecasts(slates: DataFrame, results: DataFrame, strength: DataFrame) -> DataFrame:
    """`slates` with the win percentage forecast on their day, and the same without team strength.

    `strength` holds each team's multiplier by day, as `strength_by_day` gives it.
    """
    history = results.filter(F.col("sport_type") == config.FORECAST_SPORT)
    out = slates.join(strength, ["day", "team_code"])
    for scope, bucket in (("league", BUCKET_KEY), ("all", [c for c in BUCKET_KEY if c != "league"])):
        rates = (rates_before_each_day(history, FORECAST_RULES, bucket).filter(F.col("side") == "win").drop("side")
                 .withColumnsRenamed({"odds": "odds_win", "rate": f"win_{scope}_rate"}))
        out = out.join(rates, [c for c in rates.columns if c != f"win_{scope}_rate"], "left")
    plain = F.when(F.col("multiplier").isNotNull(), win_percentage(F.lit(1).cast("decimal(8,3)")))
    return out.withColumns({"win_pct": win_percentage(F.col("multiplier")), "plain_pct": plain})


def forecast_backtest(forecasts: DataFrame) -> DataFrame:
    """Per option: mean squared error of the forecasts with and without team strength (lower is better)."""
    result = F.rtrim("game_result")
    won = result.isin(config.SELECT_WIN, "언더").cast("int")

    def brier(c: str):
        return F.avg(F.pow(F.col(c).cast("double") / 100 - F.col("won"), 2))

    return (forecasts.filter(F.col("win_pct").isNotNull() & result.isin(list(SCORED_RESULTS))).withColumn("won", won)
            .groupBy("bet_option")
            .agg(F.count(F.lit(1)).alias("forecasts"), F.sum("won").alias("wins"),
                 brier("win_pct").alias("brier"), brier("plain_pct").alias("plain_brier")))
