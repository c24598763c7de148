"""Settle picks as market results arrive on a stream.

The picks table is the state. Each micro-batch settles the previous snapshot
against the batch's results and writes a new snapshot named by the batch id,
so replaying a batch rewrites the same snapshot from the same input. Only
pending picks change and settled picks are never revised, so a pick matched by
results of several batches keeps the first. No watermark is needed: a result
of any age may settle a pick, and nothing is kept per key beyond the picks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from oddsmith import config
from oddsmith.operators.settlement import settle_picks
from oddsmith.plans.sinks import append_rows, read_or_none
from oddsmith.schemas import PICKS


def snapshot_path(state_dir: str, batch_id: int) -> str:
    return f"{state_dir}/snapshots/batch={batch_id}"


def start_stream_settlement(results_stream: DataFrame, initial_picks_path: str,
                            state_dir: str, checkpoint_dir: str,
                            as_of: _dt.datetime = config.DEFAULT_AS_OF,
                            available_now: bool = True) -> StreamingQuery:
    """Start the settlement stream; snapshots land in `state_dir`."""
    spark = results_stream.sparkSession

    def settle_batch(batch: DataFrame, batch_id: int) -> None:
        base_path = initial_picks_path if batch_id == 0 else snapshot_path(state_dir, batch_id - 1)
        base = spark.read.schema(PICKS).parquet(base_path)
        settled = settle_picks(base, batch, as_of)
        settled.write.mode("overwrite").parquet(snapshot_path(state_dir, batch_id))
        append_rows(spark.range(batch_id, batch_id + 1, 1, 1), f"{state_dir}/finished")

    writer = (results_stream.writeStream.foreachBatch(settle_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_picks(spark: SparkSession, state_dir: str, initial_picks_path: str) -> DataFrame:
    """The newest picks snapshot that the stream finished (the input if none)."""
    finished = read_or_none(spark, f"{state_dir}/finished", "id long")
    latest = None if finished is None else finished.agg(F.max("id")).first()[0]
    path = initial_picks_path if latest is None else snapshot_path(state_dir, latest)
    return spark.read.schema(PICKS).parquet(path)
