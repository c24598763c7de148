"""Stored tables that jobs keep current: match forecasts and team strength by day, odds buckets by change."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.columns import date_literal
from oddsmith.operators.bucket_changes import apply_changes
from oddsmith.plans.sinks import read_or_none, replace_day, replace_partitions, write_snapshot
from oddsmith.schemas import MATCH_FORECAST_COLUMNS

FORECAST_REPLACE_KEY = ["game_date", "game_number", "bet_option"]


def store_forecast(new_rows: DataFrame, table_path: str, today: _dt.date,
                   staging_path: str) -> DataFrame:
    """Write forecast rows into a table partitioned by `day` (the game's date).

    Today's stored rows are always removed first, even when there are no new
    rows. Stored rows of other days that share game date, game number and
    option with a new row are replaced too, so a market whose deadline and
    game fall on different days never piles up duplicates. A rerun with the
    same input leaves the table unchanged. Only touched partitions are read
    and rewritten; the merge is staged to its own folder first so no path is
    overwritten while it is being read.
    """
    spark = new_rows.sparkSession
    new = new_rows.select(*MATCH_FORECAST_COLUMNS).withColumn("day", F.to_date("game_date"))
    old = read_or_none(spark, table_path)
    if old is None:
        merged = new
    else:
        touched = new.select("day").union(spark.range(1).select(date_literal(today).alias("day"))).distinct()
        old_touched = old.join(touched, old["day"].eqNullSafe(touched["day"]), "left_semi")
        keys = new.select(*[F.col(c).alias(f"_n_{c}") for c in FORECAST_REPLACE_KEY]).distinct()
        cond = None
        for c in FORECAST_REPLACE_KEY:
            part = F.col(c).eqNullSafe(F.col(f"_n_{c}"))
            cond = part if cond is None else cond & part
        kept = (old_touched.filter(~F.coalesce(F.col("day") == date_literal(today), F.lit(False)))
                .join(keys, cond, "left_anti"))
        merged = kept.select(*MATCH_FORECAST_COLUMNS, "day").unionByName(new)
    staged = write_snapshot(merged, staging_path)
    replace_day(staged, table_path, "day", today)
    others = staged.filter(~F.coalesce(F.col("day") == date_literal(today), F.lit(False)))
    replace_partitions(others, table_path, "day")
    return new.drop("day")


def store_team_strength(rows: DataFrame, table_path: str, day: _dt.date) -> DataFrame:
    """Replace the `day` partition of the strength table with `rows`."""
    replace_day(rows.withColumn("day", date_literal(day)), table_path, "day", day)
    return rows.sparkSession.read.parquet(f"{table_path}/day={day.isoformat()}")


def stored_buckets(spark, store: str) -> DataFrame | None:
    """The buckets that `update_buckets` or `start_buckets` stored last, or None."""
    states = read_or_none(spark, f"{store}/states", "state int, change string")
    last = None if states is None else states.orderBy(F.desc("state")).first()
    return last and spark.read.parquet(f"{store}/buckets/{last.state}")


def _store_buckets(buckets: DataFrame, store: str, state: int, change: str) -> DataFrame:
    stored = write_snapshot(buckets, f"{store}/buckets/{state}")
    # The state counts once its entry is there.
    entry = stored.sparkSession.createDataFrame([(state, change)], "state int, change string")
    entry.coalesce(1).write.mode("append").parquet(f"{store}/states")
    return stored


def start_buckets(buckets: DataFrame, store: str) -> DataFrame:
    return _store_buckets(buckets, store, 0, "start")


def update_buckets(buckets: DataFrame, changed: DataFrame, store: str, change: str) -> DataFrame:
    """Store `buckets` with `changed` applied, as a new state named `change`; return it.

    A change that the store already holds isn't applied again.
    """
    states = buckets.sparkSession.read.schema("state int, change string").parquet(f"{store}/states")
    if not states.filter(F.col("change") == change).isEmpty():
        return buckets
    last = states.agg(F.max("state")).first()[0]
    return _store_buckets(apply_changes(buckets, changed), store, last + 1, change)
