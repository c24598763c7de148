"""The replay of all past days against the daily forecast run for single days."""

import datetime as _dt

from pyspark.sql import functions as F

from oddsmith.functions.columns import parse_day, yyyymmdd
from oddsmith.operators import backtest, forecast, strength
from oddsmith.sources import Tables


def _forecast_of(t: Tables, slates, day: _dt.date):
    """Win percentages of one day from tables cut to what was known on it."""
    played = parse_day("game_date")
    games = t.games.filter(played < F.lit(day)).unionByName(
        t.games.filter(played == F.lit(day)).withColumn("winner", F.lit(None).cast("string")))
    factors = strength.team_factors(
        games, t.game_snapshots.filter(F.col("gdate") < yyyymmdd(day)), t.boxscore_links, t.pitching,
        t.scores.filter(F.col("gdate") < yyyymmdd(day)), t.teams, day)
    strong = strength.team_strength(factors).filter("total IS NOT NULL")
    slate = slates.filter(F.col("day") == F.lit(day)).select(*forecast.SLATE_COLUMNS, "sport_type", "league")
    rates = forecast.slate_hit_rates(slate, t.market_results.filter(F.to_date("game_date") < F.lit(day)))
    return forecast.adjusted_probabilities(rates, strong)


def test_replay_equals_the_forecast_of_each_day(spark, odd_dir):
    t = Tables(spark, odd_dir)
    slates = backtest.past_slates(t.market_results, t.teams)
    strong = strength.strength_by_day(slates, t.games, t.game_snapshots, t.boxscore_links, t.pitching, t.scores, t.teams)
    replay = backtest.past_forecasts(slates, t.market_results, strong).cache()
    columns = ["team_code", "game_number", "bet_option", "home_team", "away_team", "odds_win", "win_pct"]
    # On the first of these days, no price had been seen before.
    for day, forecast_made in ((_dt.date(2025, 3, 11), False), (_dt.date(2025, 8, 7), True), (_dt.date(2026, 4, 17), True)):
        got = {tuple(r) for r in replay.filter((F.col("day") == F.lit(day)) & F.col("win_pct").isNotNull()).select(*columns).collect()}
        expected = {tuple(r) for r in _forecast_of(t, slates, day).filter("win_pct IS NOT NULL").select(*columns).collect()}
        assert got == expected and bool(got) == forecast_made
