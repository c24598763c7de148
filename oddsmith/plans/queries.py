"""Every query as a function of (spark, data_dir) returning a DataFrame.

`data_dir` holds the operational tables as `<name>.parquet`. Parameters take
their defaults (the data's "now" is 2026-04-26 12:00). Jobs that store tables
write below a fresh run folder inside the shared folder named by
`spark.checkpoint.dir`, never over their input, and return what they stored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith import config
from oddsmith.operators import (backtest, bucket_changes, chances, combinations, drawdown, forecast, history, linking, odds,
                                outlook, picks, ratings, readiness, reports, shifts, smoothing, strength, tuning)
from oddsmith.plans import sinks, stores
from oddsmith.session import run_dir, shared_dir
from oddsmith.sources import Tables
from oddsmith.sources import ingest as ingest_mod
from oddsmith.sources.tables import stream_table, table_path
from oddsmith.streaming import analysis as stream_analysis
from oddsmith.streaming import arrivals, bursts
from oddsmith.streaming import settlement as stream_settle

AS_OF = config.DEFAULT_AS_OF
TODAY = config.DEFAULT_AS_OF.date()
DEFAULT_SEED = "oddsmith"
CYCLE_EVERY = _dt.timedelta(minutes=20)

CANDIDATE_OUT = picks.CANDIDATE_COLUMNS
ISSUED_OUT = ["pick_id", "pay_id", "user_id", "prod_id", "pick_seq", "selection", "round",
              "game_number", "bet_option", "pick_result"]
ROUND_OUT = ["pick_id", "pay_id", "user_id", "prod_id", "pick_seq", "round", "game_number", "league",
             "sport_type", "bet_option", "selection"]
SLATE_OUT = forecast.SLATE_COLUMNS


# ---------------------------------------------------------------- market analysis

def market_analysis_refresh(spark: SparkSession, data_dir: str,
                            as_of: _dt.datetime = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Rebuild the whole market analysis table (34 columns) and return it."""
    t = Tables(spark, data_dir)
    out = out_dir or run_dir(spark, "market_analysis")
    rows = odds.market_analysis(t.markets, t.market_results, as_of)
    return sinks.replace_table(rows, f"{out}/market_analysis")


#: Noon on the 26th of each month of the year up to the data's own clock.
MONTHLY_RUNS = [_dt.datetime(2025 + m // 12, m % 12 + 1, 26, 12) for m in range(4, 16)]


def market_analysis_history(spark: SparkSession, data_dir: str, runs: list[_dt.datetime] | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """The market analysis as it would have been at each of `runs`, stored run by run.

    A run knows the results of games before its `as_of`, and those without a
    date. Each run has its own folder in `out_dir`, so running it again
    replaces its rows only; the table of all stored runs is returned.
    """
    out = out_dir or run_dir(spark, "market_analysis_history")
    t = Tables(spark, data_dir)
    moments = sorted(set(MONTHLY_RUNS if runs is None else runs))
    # The history is summed once, by the run that first knows a row; the runs add up those sums.
    by_run = sinks.write_snapshot(bucket_changes.buckets_by_run(t.market_results, moments), run_dir(spark, "buckets_by_run"))
    for n, as_of in enumerate(moments):
        at = F.lit(as_of).cast("timestamp_ntz")
        rows = odds.analysis_from_buckets(t.markets, bucket_changes.buckets_until(by_run, n), as_of).select(at.alias("as_of"), "*")
        sinks.replace_table(rows, f"{out}/run={as_of:%Y%m%dT%H%M%S}")
    return spark.read.parquet(out).drop("run")


def open_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.open_markets(Tables(spark, data_dir).markets, AS_OF)


def outcome_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.outcome_hits(Tables(spark, data_dir).market_results)


def odds_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.odds_buckets(Tables(spark, data_dir).market_results).drop("rate_hits")


def odds_buckets_from_changes(spark: SparkSession, data_dir: str, since: _dt.datetime = _dt.datetime(2026, 4, 25),
                              store_dir: str | None = None) -> DataFrame:
    """Stored buckets brought up to date with the games from `since` on and the daily rename: what changed.

    A new store starts with the buckets of the games before `since`.
    """
    t = Tables(spark, data_dir)
    store = store_dir or run_dir(spark, "odds_buckets")
    old = stores.stored_buckets(spark, store)
    if old is None:
        old = stores.start_buckets(odds.odds_buckets(bucket_changes.history_before(t.market_results, since)), store)
    changes = bucket_changes.changes_since(t.market_results, t.team_aliases, since)
    new = stores.update_buckets(old, bucket_changes.bucket_changes(changes), store, change=f"{since:%Y%m%dT%H%M%S}")
    return bucket_changes.changed_buckets(old, new)


def monotone_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rates smoothed so that a longer price never looks likelier to win."""
    return smoothing.monotone_hit_rates(odds.odds_buckets(Tables(spark, data_dir).market_results))


def hit_rate_shifts(spark: SparkSession, data_dir: str, penalty: float = 3.0) -> DataFrame:
    """Periods in which a kind of market had a steady hit rate."""
    return shifts.hit_rate_shifts(Tables(spark, data_dir).market_results, penalty)


def league_hit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return odds.league_hit_stats(t.markets, t.market_results, AS_OF)


def overall_hit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return odds.overall_hit_stats(t.markets, t.market_results, AS_OF)


def expected_value(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return odds.expected_value(t.markets, t.market_results, AS_OF)


def market_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.market_multiplicity(Tables(spark, data_dir).markets)


def result_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.result_value_profile(Tables(spark, data_dir).market_results)


def odds_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.odds_calibration(Tables(spark, data_dir).market_results)


def underdog_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of decided two-way markets won by the longer-priced side."""
    return history.underdog_win_rate(Tables(spark, data_dir).market_results)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.approx_price_quantiles(Tables(spark, data_dir).market_results)


def stream_market_analysis(spark: SparkSession, data_dir: str,
                           as_of: _dt.datetime = AS_OF, work_dir: str | None = None,
                           max_files_per_trigger: int = 1000) -> DataFrame:
    """Markets read as a stream and analysed against materialised buckets."""
    work = work_dir or run_dir(spark, "stream_market_analysis")
    t = Tables(spark, data_dir)
    lookup = sinks.write_snapshot(odds.price_lookup(odds.odds_buckets(t.market_results)),
                                  f"{work}/price_lookup")
    stream = stream_table(spark, data_dir, "markets", max_files_per_trigger)
    q = stream_analysis.start_stream_market_analysis(
        stream, lookup, f"{work}/analysis", f"{work}/_checkpoint", as_of)
    q.awaitTermination()
    return spark.read.schema(stream_analysis.STREAM_ANALYSIS_SCHEMA).parquet(f"{work}/analysis")


def stream_odds_buckets(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        max_files_per_trigger: int = 1000) -> DataFrame:
    """Bucket totals kept in streaming state while market results arrive."""
    work = work_dir or run_dir(spark, "stream_odds_buckets")
    stream = stream_table(spark, data_dir, "market_results", max_files_per_trigger)
    q = stream_analysis.start_stream_odds_buckets(stream, f"{work}/changes", f"{work}/_checkpoint")
    q.awaitTermination()
    return stream_analysis.current_buckets(spark, f"{work}/changes")


# ---------------------------------------------------------------- quotas and picks

def remaining_quota_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return picks.remaining_quota(t.payments, t.products, t.picks, "v1").select(
        "pay_id", "user_id", "prod_id", "used", "remaining")


def remaining_quota_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return picks.remaining_quota(t.payments, t.products, t.picks, "v2").select(
        "pay_id", "user_id", "prod_id", "used", "remaining")


def next_pick_seq(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return picks.purchase_quota_ledger(t.payments, t.products, t.picks,
                                       config.MIN_PAY_ID_EXCLUSIVE).select("pay_id", "next_seq")


def purchase_quota_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return picks.purchase_quota_ledger(t.payments, t.products, t.picks, None).select(
        "pay_id", "user_id", "quota", "issued", "refunded", "remaining_v1", "remaining_v2", "next_seq")


def best_combinations(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF, legs: int = 3, top: int = 100) -> DataFrame:
    """The combination bets with the highest expected return among the current signals."""
    t = Tables(spark, data_dir)
    return combinations.best_combinations(odds.market_analysis(t.markets, t.market_results, as_of), legs, top)


def backtest_pick_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the pick rule would have made money, per month and league."""
    return backtest.backtest_pick_rule(Tables(spark, data_dir).market_results)


def backtest_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the pick rule's past profit could be luck, per league."""
    return backtest.backtest_confidence(Tables(spark, data_dir).market_results)


def tune_pick_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the pick rule would have earned if each month had used the settings that did best before it."""
    return tuning.tune_pick_rule(Tables(spark, data_dir).market_results)


def user_pick_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_pick_performance(Tables(spark, data_dir).picks)


def user_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's worst balance, largest fall and longest losing run."""
    return drawdown.user_drawdown(Tables(spark, data_dir).picks)


def daily_pick_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_pick_summary(Tables(spark, data_dir).picks)


def pick_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending picks, users and purchases per market and selection."""
    t = Tables(spark, data_dir)
    return reports.pick_exposure(t.picks, t.markets)


def approx_distinct_bettors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_bettors(Tables(spark, data_dir).picks)


def stream_pick_bursts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       max_files_per_trigger: int = 1000) -> DataFrame:
    """Users who got picks less than 20 minutes apart, from picks read as a stream."""
    work = work_dir or run_dir(spark, "stream_pick_bursts")
    stream = stream_table(spark, data_dir, "picks", max_files_per_trigger)
    bursts.start_stream_pick_bursts(stream, f"{work}/bursts", f"{work}/_checkpoint").awaitTermination()
    return bursts.current_bursts(spark, f"{work}/bursts")


# ---------------------------------------------------------------- settlement


def stream_settlement(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF,
                      work_dir: str | None = None, max_files_per_trigger: int = 1000) -> DataFrame:
    """Settle picks from market results read as a stream."""
    work = work_dir or run_dir(spark, "stream_settlement")
    stream = stream_table(spark, data_dir, "market_results", max_files_per_trigger)
    initial = table_path(data_dir, "picks")
    q = stream_settle.start_stream_settlement(stream, initial, work, f"{work}/_checkpoint", as_of)
    q.awaitTermination()
    return stream_settle.latest_picks(spark, work, initial).select("pick_id", "pick_result", "game_result")


def stream_picks_and_results(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             max_files_per_trigger: int = 1000) -> DataFrame:
    """Settle picks while new picks and market results both arrive as streams.

    With the same `work_dir` a stopped run goes on where it ended.
    """
    work = work_dir or run_dir(spark, "stream_picks_and_results")
    new_picks, results = (stream_table(spark, data_dir, name, max_files_per_trigger) for name in ("picks", "market_results"))
    arrivals.start_stream_settlements(new_picks, results, f"{work}/settled", f"{work}/_checkpoint").awaitTermination()
    return arrivals.picks_with_settlements(Tables(spark, data_dir).picks, f"{work}/settled").select(
        "pick_id", "pick_result", "game_result")


# ---------------------------------------------------------------- names


# ---------------------------------------------------------------- team strength

def _lines(t: Tables, day: _dt.date) -> DataFrame:
    return strength.pitching_lines(strength.latest_snapshots(t.game_snapshots, day),
                                   t.boxscore_links, t.pitching)


def recent_home_form(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return strength.recent_home_form(t.games, t.teams)


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return strength.latest_snapshots(Tables(spark, data_dir).game_snapshots, TODAY)


def pitching_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(Tables(spark, data_dir), TODAY)


def batting_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return strength.batting_factor(_lines(t, TODAY), t.teams)


def era_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return strength.era_factor(_lines(t, TODAY), t.teams)


def todays_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return strength.todays_fixtures(Tables(spark, data_dir).games, TODAY)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return strength.head_to_head(t.games, t.teams, TODAY)


def home_away_record(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return strength.home_away_record(t.games, t.teams)


def runs_scored_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return strength.runs_scored_factor(t.scores, t.teams)


def runs_allowed_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return strength.runs_allowed_factor(t.scores, t.teams)


def scoring_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return strength.scoring_ranks(Tables(spark, data_dir).scores)


def conceding_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return strength.conceding_ranks(Tables(spark, data_dir).scores)


def _factors(t: Tables, day: _dt.date) -> DataFrame:
    return strength.team_factors(t.games, t.game_snapshots, t.boxscore_links, t.pitching,
                                 t.scores, t.teams, day)


def team_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _factors(Tables(spark, data_dir), TODAY)


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return strength.team_strength(_factors(Tables(spark, data_dir), TODAY))


def team_strength_refresh(spark: SparkSession, data_dir: str, day: _dt.date = TODAY,
                          out_dir: str | None = None) -> DataFrame:
    """All teams' factor scores and multiplier, stored as the day's partition."""
    out = out_dir or run_dir(spark, "team_strength")
    t = Tables(spark, data_dir)
    rows = strength.team_strength_wide(_factors(t, day), t.teams)
    return stores.store_team_strength(rows, f"{out}/team_strength", day)


def fit_team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fitted strength per team, to hold against the six-factor strength."""
    t = Tables(spark, data_dir)
    return ratings.fit_team_ratings(t.games, t.teams)


def season_outlook(spark: SparkSession, data_dir: str, as_of: _dt.date = TODAY) -> DataFrame:
    """Every team's expected wins and its chance to finish the season first."""
    t = Tables(spark, data_dir)
    return outlook.season_outlook(t.games, t.teams, as_of)


# ---------------------------------------------------------------- forecast

def todays_slate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return forecast.todays_slate(t.markets, t.teams, TODAY).select(*SLATE_OUT)


def slate_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rates = forecast.slate_hit_rates(forecast.todays_slate(t.markets, t.teams, TODAY), t.market_results)
    return rates.select("game_number", "bet_option", "home_team", "away_team", "team_code",
                        *forecast.RATE_COLUMNS)


def adjusted_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rates = forecast.slate_hit_rates(forecast.todays_slate(t.markets, t.teams, TODAY), t.market_results)
    strong = strength.team_strength(_factors(t, TODAY))
    return forecast.adjusted_probabilities(rates, strong).select(
        "game_number", "bet_option", "home_team", "away_team", "win_pct", "draw_pct", "lose_pct")


def match_forecast_refresh(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF,
                           out_dir: str | None = None) -> DataFrame:
    """Rebuild today's forecasts for all teams and replace the touched days."""
    out = out_dir or run_dir(spark, "match_forecast")
    t = Tables(spark, data_dir)
    day = as_of.date()
    strong = sinks.write_snapshot(strength.team_strength(_factors(t, day)), f"{out}/_strength")
    rows = forecast.match_forecast(t.markets, t.market_results, t.teams, strong, day)
    new = sinks.write_snapshot(rows, f"{out}/_new_rows")
    return stores.store_forecast(new, f"{out}/match_forecast", day, f"{out}/_staging")


def forecast_backtest(spark: SparkSession, data_dir: str, as_of: _dt.date = TODAY) -> DataFrame:
    """How well past days' forecasts did, with and without team strength."""
    t = Tables(spark, data_dir)
    slates = backtest.past_slates(t.market_results, t.teams, as_of)
    strong = strength.strength_by_day(slates, t.games, t.game_snapshots, t.boxscore_links, t.pitching, t.scores, t.teams)
    return backtest.forecast_backtest(backtest.past_forecasts(slates, t.market_results, strong))


def learn_outcome_chances(spark: SparkSession, data_dir: str, split: _dt.datetime = _dt.datetime(2026, 3, 1),
                          out_dir: str | None = None) -> DataFrame:
    """Learn from markets before `split` how likely the home win or the under is, and forecast later ones.

    The learned model stays in `out_dir`/chance_model for other markets.
    """
    results = Tables(spark, data_dir).market_results
    out = out_dir or run_dir(spark, "outcome_chances")
    model = sinks.write_snapshot(chances.learn_chances(results, split), f"{out}/chance_model")
    return chances.forecast_chances(results, model, split)


# ---------------------------------------------------------------- ingest

def ingest_market_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "ingest_market_results")
    return ingest_mod.ingest_market_results(
        spark, table_path(data_dir, "market_results"), f"{out}/market_results", f"{out}/quarantine")


def ingest_box_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "ingest_box_scores")
    return ingest_mod.ingest_box_scores(spark, data_dir, out)

