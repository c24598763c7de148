"""Market analysis for markets arriving on a stream, and odds buckets kept
current from a stream of settled results."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from oddsmith import config
from oddsmith.functions.columns import ratio
from oddsmith.functions.rules import ANALYSIS_RULES, RuleSet
from oddsmith.operators.odds import (BUCKET_KEY, add_expected_values, attach_lookup_stats,
                                     open_markets, outcome_hits)
from oddsmith.schemas import RATE

STREAM_ANALYSIS_COLUMNS = [
    "round", "game_number", "league", "sport_type", "bet_option", "home_team", "away_team",
    "odds_win", "odds_draw", "odds_lose", "win_league_rate", "lose_league_rate",
    "win_all_rate", "lose_all_rate", "win_league_ev", "lose_league_ev",
]
#: Declared, so that a stream without an open market reads as an empty table.
STREAM_ANALYSIS_SCHEMA = ", ".join(
    f"{c} {'decimal(8,2)' if c.startswith('odds_') else 'decimal(3,2)' if c.endswith('_rate') else 'decimal(14,2)' if c.endswith('_ev') else 'string'}"
    for c in STREAM_ANALYSIS_COLUMNS)


def start_stream_market_analysis(market_stream: DataFrame, lookup: DataFrame,
                                 sink_path: str, checkpoint_dir: str,
                                 as_of: _dt.datetime = config.DEFAULT_AS_OF,
                                 available_now: bool = True) -> StreamingQuery:
    """Analyse each arriving open market against a static price lookup
    (`odds.price_lookup`).

    Stream-static left joins only, so no state is kept; each arriving row is
    treated as its own market. The lookup should be materialised (written or
    checkpointed) so micro-batches do not recompute the history. The file
    sink with a checkpoint appends each batch exactly once.
    """
    rows = attach_lookup_stats(open_markets(market_stream, as_of), lookup)
    out = add_expected_values(rows).select(*STREAM_ANALYSIS_COLUMNS)
    writer = (out.writeStream.format("parquet").option("path", sink_path)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_stream_odds_buckets(result_stream: DataFrame, changes_dir: str, checkpoint_dir: str,
                              rules: RuleSet = ANALYSIS_RULES,
                              available_now: bool = True) -> StreamingQuery:
    """Keep per-bucket counts in the state store as results arrive.

    Update mode emits the new totals of every bucket a batch touched; each batch
    writes them to its own folder, so a replayed batch rewrites the same rows.
    No watermark: late rows count like any other and no bucket is ever dropped.
    """
    hits = outcome_hits(result_stream, rules, keep=["sport_type", "bet_option", "league"])
    counts = hits.groupBy(*BUCKET_KEY).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("count_hit").alias("hits"),
        F.count_if("rate_hit").alias("rate_hits"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{changes_dir}/batch={batch_id}"))

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_changes)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_buckets(spark: SparkSession, changes_dir: str) -> DataFrame:
    """Latest totals per bucket from the change folders, with the hit rate."""
    changes = spark.read.parquet(changes_dir)
    latest = changes.groupBy(*BUCKET_KEY).agg(
        F.max_by(F.struct("games", "hits", "rate_hits"), "batch_id").alias("t"))
    return latest.select(*BUCKET_KEY, "t.games", "t.hits",
                         ratio("t.rate_hits", "t.games", 2).cast(RATE).alias("rate"))


