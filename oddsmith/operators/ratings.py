"""One strength per team, fitted to game outcomes with opponents and home advantage in view."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATINGS = "team_code string, league string, games bigint, wins bigint, strength double, home_factor double"


def fit_team_ratings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Strength and home factor of every team with a decided game inside its league.

    A home team wins with the odds home factor x its strength / the visitor's
    strength. Ratings (logarithms of strengths) and the home edge of a league
    minimise the negative log-likelihood plus half their sum of squares, which
    keeps unbeaten teams finite and has one minimum only. Games without a
    winner, between leagues or with unknown teams don't count.

    Games are counted per pair of teams before leagues are fitted, one task
    each, so a fit sees at most the square of a league's teams however many
    games were played.
    """
    counted = games.filter(F.col("winner").isin("HOME", "AWAY"))
    pairs = pairs_within_leagues(counted, teams, F.count_if(F.col("winner") == "HOME").alias("home_wins"))
    return pairs.groupBy("league").applyInPandas(_fit_league, RATINGS)


def pairs_within_leagues(games: DataFrame, teams: DataFrame, *counts: Column) -> DataFrame:
    """`games` between two teams of one league, counted per home and away team, with further `counts`."""
    known = teams.filter(F.col("league").isNotNull())
    home = known.select(F.col("team_code").alias("home_team_code"), "league")
    away = known.select(F.col("team_code").alias("away_team_code"), "league")
    return (games.filter(F.col("home_team_code") != F.col("away_team_code"))
            .groupBy("home_team_code", "away_team_code").agg(F.count(F.lit(1)).alias("games"), *counts)
            .join(home, "home_team_code").join(away, ["away_team_code", "league"]))


def _fit_league(pairs: pd.DataFrame) -> pd.DataFrame:
    played, home_wins = pairs["games"].to_numpy(), pairs["home_wins"].to_numpy()
    codes, place = np.unique(pairs[["home_team_code", "away_team_code"]].to_numpy(dtype=object), return_inverse=True)
    home, away = place.reshape(-1, 2).T
    values = _minimise(home, away, played, home_wins, len(codes))
    size = len(codes)
    return pd.DataFrame({
        "team_code": codes,
        "league": pairs["league"].iloc[0],
        "games": (np.bincount(home, played, size) + np.bincount(away, played, size)).astype("int64"),
        "wins": (np.bincount(home, home_wins, size) + np.bincount(away, played - home_wins, size)).astype("int64"),
        "strength": np.exp(values[:-1]),
        "home_factor": np.exp(values[-1]),
    })


def _minimise(home: np.ndarray, away: np.ndarray, played: np.ndarray, home_wins: np.ndarray, teams: int) -> np.ndarray:
    """The teams' ratings and, last, the home edge, by Newton's method; a step
    that would overshoot is halved until the loss falls."""
    def lead(x):
        return x[home] - x[away] + x[-1]

    def loss(x):
        return played @ np.logaddexp(0, lead(x)) - home_wins @ lead(x) + x @ x / 2

    values = np.zeros(teams + 1)
    # What each pair adds to the slope and the curve: its home team, its visitor and the edge, with their signs.
    parts = [(home, 1), (away, -1), (np.full(len(home), teams), 1)]
    for _ in range(100):
        chance = (1 + np.tanh(lead(values) / 2)) / 2
        slope, curve = values.copy(), np.eye(teams + 1)
        for at, sign in parts:
            np.add.at(slope, at, sign * (played * chance - home_wins))
            for other, its_sign in parts:
                np.add.at(curve, (at, other), sign * its_sign * played * chance * (1 - chance))
        step = np.linalg.solve(curve, slope)
        while np.abs(step).max() > 1e-9 and loss(values - step) > loss(values):
            step /= 2
        values = values - step
        if np.abs(step).max() <= 1e-9:
            break
    return values
