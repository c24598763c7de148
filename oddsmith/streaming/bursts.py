"""Users who get picks faster than the issuing schedule allows, as picks arrive.

A burst is a chain of one user's picks with less than a given gap from each to
the next. Bursts can be merged: two that overlap, or lie closer than the gap,
are one. So every batch is reduced to its own bursts and stored, and the bursts
of all batches are merged when they are read. A late pick only adds a burst of
one, which may join two others, and no state is kept between batches.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from oddsmith.plans.sinks import read_or_none

BURSTS = "user_id string, first_dt timestamp_ntz, last_dt timestamp_ntz, picks long, purchases array<long>"
#: A user's next pick is due this long after the last one.
ISSUE_GAP = _dt.timedelta(minutes=20)


def _merged(bursts: DataFrame, gap: _dt.timedelta, *within: str) -> DataFrame:
    key = ["user_id", *within]
    in_order = Window.partitionBy(*key).orderBy("first_dt")
    reached = F.max("last_dt").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first_dt") >= reached + F.lit(gap), F.lit(True)).cast("int")
    numbered = bursts.withColumn("_opens", opens).withColumn("_burst", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*key, "_burst").agg(
        F.min("first_dt").alias("first_dt"), F.max("last_dt").alias("last_dt"), F.sum("picks").alias("picks"),
        F.array_distinct(F.flatten(F.collect_list("purchases"))).alias("purchases")).drop("_burst")


def merge_bursts(bursts: DataFrame, gap: _dt.timedelta = ISSUE_GAP) -> DataFrame:
    """The bursts that `bursts` form together.

    They are merged within each day first, so a user with very many is spread
    over tasks and brings few to the last one.
    """
    daily = _merged(bursts.withColumn("_day", F.to_date("first_dt")), gap, "_day")
    return _merged(daily.drop("_day"), gap)


def picks_as_bursts(picks: DataFrame) -> DataFrame:
    """Every pick with a user and a time as a burst of its own."""
    return picks.filter("user_id IS NOT NULL AND create_dt IS NOT NULL").select(
        "user_id", F.col("create_dt").alias("first_dt"), F.col("create_dt").alias("last_dt"), F.lit(1).cast("long").alias("picks"),
        F.array_compact(F.array("pay_id")).alias("purchases"))


def start_stream_pick_bursts(pick_stream: DataFrame, bursts_dir: str, checkpoint_dir: str, gap: _dt.timedelta = ISSUE_GAP,
                             available_now: bool = True) -> StreamingQuery:
    """Store the bursts of each batch; a batch that runs again replaces its own."""

    def store(batch: DataFrame, batch_id: int) -> None:
        merge_bursts(picks_as_bursts(batch), gap).write.mode("overwrite").parquet(f"{bursts_dir}/batch={batch_id}")

    writer = pick_stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_bursts(spark, bursts_dir: str, gap: _dt.timedelta = ISSUE_GAP, least: int = 2) -> DataFrame:
    """Bursts of at least `least` picks among all that arrived, with their number of purchases."""
    stored = read_or_none(spark, bursts_dir, BURSTS)
    found = merge_bursts(spark.createDataFrame([], BURSTS) if stored is None else stored.drop("batch"), gap)
    return found.filter(F.col("picks") >= least).withColumn("purchases", F.size("purchases").cast("long"))
