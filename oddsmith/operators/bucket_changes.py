"""Odds buckets brought up to date from what changed in the history.

A change is a row of the history with a sign: +1 for a row that came in, -1 for
one that went. A corrected or renamed row is one of each. Rows that stay as they
were take no part, so the work grows with the changes and the buckets, not with
the history behind them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.columns import ratio, ts_literal
from oddsmith.operators.names import normalize_team_names
from oddsmith.operators.odds import BUCKET_KEY, outcome_hits
from oddsmith.schemas import RATE

COUNTS = ["games", "hits", "rate_hits"]


def history_before(results: DataFrame, since: _dt.datetime) -> DataFrame:
    """Rows of games before `since`, and those without a date."""
    return results.filter(F.col("game_date").isNull() | (F.col("game_date") < ts_literal(since)))


def changes_since(results: DataFrame, aliases: DataFrame, since: _dt.datetime) -> DataFrame:
    """Signed rows that turn `history_before` into the whole history under its new names.

    Later games come in; an earlier one whose league was renamed goes from its
    old league and comes into the new one.
    """
    renamed = normalize_team_names(results.withColumn("league_before", F.col("league")), aliases)
    known = F.coalesce(F.col("game_date") < ts_literal(since), F.lit(True))
    moved = ~F.col("league").eqNullSafe(F.col("league_before"))
    row = lambda sign, league: F.struct(F.lit(sign).alias("sign"), F.col(league).alias("league"))
    signed = F.when(~known, F.array(row(1, "league"))).when(moved, F.array(row(-1, "league_before"), row(1, "league")))
    return renamed.select(*[c for c in results.columns if c != "league"], F.inline(signed))


def buckets_by_run(results: DataFrame, runs: list[_dt.datetime]) -> DataFrame:
    """Bucket counts of the rows that each of the ascending `runs` is the first to know, as `run` (from 0).

    A run knows games before it and those without a date.
    """
    later = [F.coalesce(F.col("game_date") >= ts_literal(r), F.lit(False)).cast("int") for r in runs]
    rows = results.withColumn("run", sum(later, F.lit(0))).filter(F.col("run") < len(runs))
    return (outcome_hits(rows, keep=["sport_type", "bet_option", "league", "run"]).groupBy(*BUCKET_KEY, "run")
            .agg(F.count("*").alias("games"), F.count_if("count_hit").alias("hits"), F.count_if("rate_hit").alias("rate_hits")))


def buckets_until(by_run: DataFrame, run: int) -> DataFrame:
    """The odds buckets that `run` knows, from `buckets_by_run`."""
    known = by_run.filter(F.col("run") <= run).groupBy(*BUCKET_KEY)
    return with_rate(known.agg(*[F.sum(c).alias(c) for c in COUNTS]))


def bucket_changes(changes: DataFrame) -> DataFrame:
    """How much each bucket's counts change; `changes` are history rows with a `sign`."""
    hits = outcome_hits(changes, keep=["sport_type", "bet_option", "league", "sign"])
    return hits.groupBy(*BUCKET_KEY).agg(
        F.sum("sign").alias("games"), F.sum(F.when(F.col("count_hit"), F.col("sign")).otherwise(0)).alias("hits"),
        F.sum(F.when(F.col("rate_hit"), F.col("sign")).otherwise(0)).alias("rate_hits"))


def with_rate(buckets: DataFrame) -> DataFrame:
    return buckets.withColumn("rate", ratio("rate_hits", "games", 2).cast(RATE))


def apply_changes(buckets: DataFrame, changed: DataFrame) -> DataFrame:
    """`buckets` (key and `COUNTS`) after `bucket_changes`; those without games are gone."""
    columns = [*BUCKET_KEY, *COUNTS]
    return with_rate(buckets.select(*columns).unionByName(changed.select(*columns)).groupBy(*BUCKET_KEY)
                     .agg(*[F.sum(c).alias(c) for c in COUNTS]).filter(F.col("games") > 0))


def changed_buckets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Buckets whose games, hits or rate differ between two states, with both counts."""
    side = lambda df, name: df.select(*BUCKET_KEY, F.lit(name).alias("state"), "games", "hits", "rate")
    of = lambda name, column: F.max(F.when(F.col("state") == name, F.col(column)))
    count = lambda name, column: F.coalesce(of(name, column), F.lit(0).cast("bigint"))
    both = side(before, "before").unionByName(side(after, "after")).groupBy(*BUCKET_KEY).agg(
        count("before", "games").alias("games_before"), count("before", "hits").alias("hits_before"), of("before", "rate").alias("rate_before"),
        count("after", "games").alias("games"), count("after", "hits").alias("hits"), of("after", "rate").alias("rate"))
    same = (F.col("games") == F.col("games_before")) & (F.col("hits") == F.col("hits_before")) & F.col("rate").eqNullSafe(F.col("rate_before"))
    return both.filter(~same).drop("rate_before")
