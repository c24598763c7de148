"""Fitted team ratings: exact at the minimum, and untouched by games that don't count."""

import math
from collections import defaultdict

from pytest import approx

from oddsmith.operators.ratings import fit_team_ratings
from oddsmith.plans import queries
from oddsmith.sources import Tables

GAMES = "game_date string, home_team_code string, away_team_code string, winner string"
TEAMS = "team_code string, team_name string, league string, sport_type string"


def _slopes(games, teams, ratings):
    """Slope of the loss in every rating and home edge, summed game by game."""
    league = {t.team_code: t.league for t in teams.collect()}
    rating = {r.team_code: math.log(r.strength) for r in ratings}
    edge = {r.league: math.log(r.home_factor) for r in ratings}
    slope = {**rating, **edge}
    played = defaultdict(int)
    for g in games.collect():
        home, away = g.home_team_code, g.away_team_code
        own = league.get(home)
        if g.winner not in ("HOME", "AWAY") or home == away or own is None or own != league.get(away):
            continue
        miss = 1 / (1 + math.exp(rating[away] - rating[home] - edge[own])) - (g.winner == "HOME")
        slope[home] += miss
        slope[away] -= miss
        slope[own] += miss
        played[home] += 1
        played[away] += 1
    return slope, played


def test_ratings_lie_at_the_minimum(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        t = Tables(spark, folder)
        ratings = queries.fit_team_ratings(spark, folder).collect()
        slope, played = _slopes(t.games, t.teams, ratings)
        assert max(map(abs, slope.values())) < 1e-6
        assert {r.team_code: r.games for r in ratings} == played


def test_one_sided_league_stays_finite_and_other_games_are_ignored(spark):
    teams = spark.createDataFrame([("A", "a", "L", "s"), ("B", "b", "L", "s"), ("C", "c", "M", "s"), ("D", "d", None, "s")], TEAMS)
    counted = [(None, "A", "B", "HOME")] * 3 + [(None, "B", "A", "AWAY")] * 3
    ignored = [("x", "A", "C", "HOME"), ("x", "A", "A", "HOME"), ("x", "D", "D", "AWAY"), ("x", "A", "B", "DRAW"),
               ("x", "A", None, "HOME"), ("x", "A", "Z", "HOME"), ("x", "B", "A", None)]
    a, b = fit_team_ratings(spark.createDataFrame(counted + ignored, GAMES), teams).orderBy("team_code").collect()
    assert (a.team_code, a.games, a.wins, b.games, b.wins) == ("A", 6, 6, 6, 0)
    # Without an edge both ratings are r and -r with r = 6 / (1 + exp(2 r)).
    assert a.home_factor == approx(1) and a.strength * b.strength == approx(1)
    assert math.log(a.strength) == approx(6 / (1 + a.strength ** 2))
    assert fit_team_ratings(spark.createDataFrame([], GAMES), teams).isEmpty()
