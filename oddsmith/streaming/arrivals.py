"""Settle picks while picks and market results both keep arriving.

Pending picks and settling results are two streams, joined on the match key of
`operators.settlement`. The join keeps both sides, so a pick meets a result
whichever comes first, however old either is. Every match is stored as a
settled pick; of several for one pick the smallest result counts, which doesn't
depend on the order of arrival. So picks are never rewritten, and a batch that
is run again after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from oddsmith import config
from oddsmith.operators.settlement import match_digest, outcome, pending_picks, results_by_market
from oddsmith.plans.sinks import read_or_none

SETTLED = "pick_id long, pick_result string, game_result string"
#: Keeps the state on the executors' disks, with changes written to the checkpoint.
#: Both sides of the join share one store per partition, where the default opens four.
_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def start_stream_settlements(picks: DataFrame, results: DataFrame, settled_dir: str, checkpoint_dir: str,
                             min_pick_id: int = config.MIN_SETTLE_PICK_ID, available_now: bool = True) -> StreamingQuery:
    """Store a row in `settled_dir` for each match of the streams `picks` and `results`.

    Repeated results are dropped as they arrive, so the state holds a result
    once per market. It holds every pending pick and every market, since no row
    is ever too late.
    """
    spark = picks.sparkSession
    known = results_by_market(results).withColumnRenamed("game_result", "result").dropDuplicates()
    matches = (pending_picks(picks, min_pick_id).select(match_digest().alias("market"), "pick_id", "selection").join(known, "market")
               .select("pick_id", outcome(F.col("result"), F.col("selection")).alias("pick_result"),
                       F.col("result").alias("game_result")))

    def store(batch: DataFrame, batch_id: int) -> None:
        smallest_results(batch).write.mode("overwrite").parquet(f"{settled_dir}/batch={batch_id}")

    writer = matches.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    before = {name: spark.conf.get(name) for name in _STATE}
    for name, value in _STATE.items():
        spark.conf.set(name, value)
    try:
        return writer.start()  # takes the settings with it
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def smallest_results(settled: DataFrame) -> DataFrame:
    """One row per pick: the settlement by its smallest result."""
    best = F.min_by(F.struct("pick_result", "game_result"), "game_result")
    return settled.groupBy("pick_id").agg(best.alias("best")).select("pick_id", "best.*")


def picks_with_settlements(picks: DataFrame, settled_dir: str) -> DataFrame:
    """All columns of `picks`, with what the stream has settled so far."""
    settled = read_or_none(picks.sparkSession, settled_dir, SETTLED)
    if settled is None:
        return picks
    now = smallest_results(settled).select("pick_id", F.struct("pick_result", "game_result").alias("now"))
    new = {c: F.when(F.col("now").isNotNull(), F.col(f"now.{c}")).otherwise(F.col(c)) for c in ("pick_result", "game_result")}
    return picks.join(now, "pick_id", "left").withColumns(new).select(*picks.columns)
