"""How each league's season may end, from fitted strengths and the games still to play."""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith import config
from oddsmith.functions.columns import date_literal, parse_day
from oddsmith.operators.ratings import fit_team_ratings, pairs_within_leagues
from oddsmith.operators.strength import home_away_record

OUTLOOK = "team_code string, league string, wins bigint, remaining bigint, expected_wins double, first_chance double"
#: Seasons played out per league; a chance is then within 0.01 in all but one of 10,000 cases.
SEASONS = 40_000


def season_outlook(games: DataFrame, teams: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF.date(),
                   end: _dt.date = config.SEASON_END) -> DataFrame:
    """Every team's wins so far, games left, expected wins and chance to finish with most wins.

    Covers leagues with a game left from `as_of` to `end`. A home team wins
    with the odds home factor x its strength / the visitor's strength, as
    `fit_team_ratings` has them; unrated teams and leagues have 1. Teams that
    tie for most wins share the first place.

    Games are counted per pair of teams first, so the task that plays out a
    league sees at most the square of its teams. A league's name seeds its
    draws, so a rerun gives the same chances.
    """
    left = games.filter(F.col("winner").isNull() & parse_day("game_date").between(date_literal(as_of), date_literal(end)))
    record = home_away_record(games, teams).select("team_code", (F.col("home_wins") + F.col("away_wins")).alias("wins"))
    standings = (teams.filter(F.col("league").isNotNull()).select("team_code", "league").join(record, "team_code")
                 .join(fit_team_ratings(games, teams).select("team_code", "strength", "home_factor"), "team_code", "left"))
    pairs = pairs_within_leagues(left, teams).withColumnRenamed("league", "of_league")
    return standings.groupBy("league").cogroup(pairs.groupBy("of_league")).applyInPandas(_play_out, OUTLOOK)


def _play_out(standings: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    if pairs.empty:
        return pd.DataFrame(columns=["team_code", "league", "wins", "remaining", "expected_wins", "first_chance"])
    standings = standings.sort_values("team_code", ignore_index=True)
    pairs = pairs.sort_values(["home_team_code", "away_team_code"])
    strength, factor = standings["strength"].fillna(1).to_numpy(), standings["home_factor"].max()
    codes = pd.Index(standings["team_code"])
    home, away = (codes.get_indexer(pairs[f"{side}_team_code"]) for side in ("home", "away"))
    games, advantage = pairs["games"].to_numpy(), strength[home] * (1 if np.isnan(factor) else factor)
    chance = advantage / (advantage + strength[away])

    wins, size = standings["wins"].to_numpy(), len(standings)
    rng = np.random.default_rng(list(standings["league"].iloc[0].encode()))
    final = np.repeat(wins[:, None], SEASONS, axis=1)
    for h, a, n, p in zip(home, away, games, chance):
        won = rng.binomial(n, p, SEASONS)
        final[h] += won
        final[a] += n - won
    first = final == final.max(axis=0)
    return pd.DataFrame({
        "team_code": standings["team_code"], "league": standings["league"], "wins": wins,
        "remaining": (np.bincount(home, games, size) + np.bincount(away, games, size)).astype("int64"),
        "expected_wins": wins + np.bincount(home, games * chance, size) + np.bincount(away, games * (1 - chance), size),
        "first_chance": (first / first.sum(axis=0)).mean(axis=1),
    })
