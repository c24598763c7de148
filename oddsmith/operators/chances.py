"""Chance of the home win or the under, learned from past markets and their prices.

A price states a chance of its own. How far to trust it is learned per sport
and option: the log odds of a win are `offset` + `slope` x the log odds that
the prices state. Markets at rare or new prices are covered by the same line.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith import config
from oddsmith.functions.columns import ts_literal
from oddsmith.operators.backtest import SCORED_RESULTS

KEY = ["year", "round", "game_number", "league", "sport_type", "bet_option",
       "odds_win", "odds_draw", "odds_lose", "home_team", "away_team", "game_date"]
MODEL = "sport_type string, bet_option string, games bigint, offset double, slope double"
#: Weight of the prices' own chance against the history: that of about four games each.
TRUST = 25.0


def stated_lead() -> Column:
    """Log odds of the home win that a row's prices state, the bookmaker's margin taken out."""
    others = sum((F.coalesce(F.when(F.col(c) > 1, 1 / F.col(c).cast("double")), F.lit(0.0)) for c in ("odds_draw", "odds_lose")), F.lit(0.0))
    return -F.log(F.col("odds_win").cast("double") * others)


def priced(results: DataFrame) -> DataFrame:
    return results.filter((F.col("odds_win") > 1) & (F.col("odds_lose") > 1))


def learn_chances(results: DataFrame, split: _dt.datetime) -> DataFrame:
    """`offset` and `slope` per sport and option, from decided markets dated before `split`.

    Markets are counted by their stated log odds in steps of 0.01 first, so a
    fit sees a few thousand rows however long the history is, and whole
    numbers only, so a rerun learns the same.
    """
    result = F.rtrim("game_result")
    cells = (priced(results).filter((F.col("game_date") < ts_literal(split)) & result.isin(list(SCORED_RESULTS)))
             .groupBy("sport_type", "bet_option", F.round(stated_lead() * 100).cast("int").alias("lead"))
             .agg(F.count(F.lit(1)).alias("games"), F.count_if(result.isin(config.SELECT_WIN, "언더")).alias("wins")))
    return cells.groupBy("sport_type", "bet_option").applyInPandas(_fit, MODEL)


def _fit(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values("lead")
    games, wins = cells["games"].to_numpy(), cells["wins"].to_numpy()
    terms = np.column_stack([np.ones(len(cells)), cells["lead"] / 100])
    stated = np.array([0.0, 1.0])
    # The loss is nowhere more curved than this, so no step can overshoot.
    curve = (terms.T * games) @ terms / 4 + TRUST * np.eye(2)
    line = stated
    for _ in range(1000):
        chance = (1 + np.tanh(terms @ line / 2)) / 2
        step = np.linalg.solve(curve, terms.T @ (games * chance - wins) + TRUST * (line - stated))
        line = line - step
        if np.abs(step).max() < 1e-12:
            break
    return pd.DataFrame([(cells["sport_type"].iloc[0], cells["bet_option"].iloc[0], games.sum(), *line)],
                        columns=["sport_type", "bet_option", "games", "offset", "slope"])


def forecast_chances(results: DataFrame, model: DataFrame, split: _dt.datetime) -> DataFrame:
    """The distinct markets dated from `split` on, with both prices, and their `chance`.

    A sport and option that `model` doesn't know has the chance its prices state.
    """
    own = model.select(F.col("sport_type").alias("_sport"), F.col("bet_option").alias("_option"), "offset", "slope")
    lead = F.coalesce("offset", F.lit(0.0)) + F.coalesce("slope", F.lit(1.0)) * stated_lead()
    chance = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), 1 / (1 + F.exp(-lead))))
    return (priced(results).filter(F.col("game_date") >= ts_literal(split)).select(*KEY).distinct()
            .join(own, F.col("sport_type").eqNullSafe(F.col("_sport")) & F.col("bet_option").eqNullSafe(F.col("_option")), "left")
            .select(*KEY, chance.alias("chance")))
