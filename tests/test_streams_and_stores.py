"""Streams equal their batch forms across micro-batches and a restart; stores
replace exactly the days they should."""

import datetime as _dt
import os
import re

import pytest
from pyspark.sql import functions as F

from oddsmith.operators import odds
from oddsmith.plans import queries, sinks, stores
from oddsmith.schemas import MARKET_RESULTS, MARKETS, MATCH_FORECAST_COLUMNS
from oddsmith.sources import Tables
from oddsmith.sources.tables import stream_table
from oddsmith.streaming import analysis as sa
from oddsmith.streaming import arrivals
from oddsmith.streaming import settlement as ss
from tests.builders import AS_OF, d, pick, picks_df, result, results_df


def _split_into_files(df, folder, parts):
    """Write `df` as `parts` separate Parquet files (one per micro-batch)."""
    split = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        split.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def _stage(spark, sources, landing, upto):
    """Make the first `upto` source folders arrive in the landing folder
    (folders already there are left alone, as in a real landing area)."""
    for i, src in enumerate(sources[:upto]):
        target = f"{landing}/batch{i}"
        if not os.path.exists(target):
            spark.read.parquet(src).coalesce(1).write.parquet(target)


def _settling_stream(spark, folder, picks, results):
    """The finished stream over these made-up rows, and the folder of its checkpoint."""
    picks_df(spark, picks).write.parquet(f"{folder}/picks.parquet")
    results_df(spark, results).write.parquet(f"{folder}/market_results.parquet")
    streams = [stream_table(spark, folder, name) for name in ("picks", "market_results")]
    query = arrivals.start_stream_settlements(*streams, f"{folder}/settled", f"{folder}/ckpt")
    query.awaitTermination()
    return query, f"{folder}/ckpt"


def test_joined_streams_keep_one_store_per_partition(spark, scratch_dir):
    _, checkpoint = _settling_stream(spark, scratch_dir, [pick()], [result()])
    stores_of_a_side = [d for d, _, _ in os.walk(f"{checkpoint}/state") if "keyToNumValues" in d]
    assert os.path.isdir(f"{checkpoint}/state") and not stores_of_a_side


def test_settling_stream_is_shuffled_by_a_short_key(spark, scratch_dir, capsys):
    query, _ = _settling_stream(spark, scratch_dir, [pick()], [result()])
    query.explain()
    shuffled = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", capsys.readouterr().out)
    # The market and the result at most, not the eight texts that name a market.
    assert len(shuffled) >= 3 and all(len(keys.split(", ")) <= 2 for keys in shuffled)


def test_stream_buckets_equal_batch_buckets_after_restart(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    sources = _split_into_files(t.market_results, f"{scratch_dir}/src", 3)
    landing, changes, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/changes", f"{scratch_dir}/ckpt"
    for upto in (1, 3):
        _stage(spark, sources, landing, upto)
        stream = (spark.readStream.schema(MARKET_RESULTS).option("maxFilesPerTrigger", 1)
                  .parquet(f"{landing}/*"))
        sa.start_stream_odds_buckets(stream, changes, ckpt).awaitTermination()
    got = sa.current_buckets(spark, changes)
    want = odds.odds_buckets(t.market_results).drop("rate_hits")
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_stream_market_analysis_equals_batch_per_row(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    lookup = sinks.write_snapshot(odds.price_lookup(odds.odds_buckets(t.market_results)),
                                  f"{scratch_dir}/lookup")
    sources = _split_into_files(t.markets, f"{scratch_dir}/src", 3)
    landing = f"{scratch_dir}/landing"
    for upto in (2, 3):
        _stage(spark, sources, landing, upto)
        stream = spark.readStream.schema(MARKETS).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        sa.start_stream_market_analysis(stream, lookup, f"{scratch_dir}/out",
                                        f"{scratch_dir}/ckpt", AS_OF).awaitTermination()
    got = spark.read.parquet(f"{scratch_dir}/out")
    assert got.count() == odds.open_markets(t.markets, AS_OF).count()
    batch = odds.market_analysis(t.markets, t.market_results, AS_OF).select(*got.columns)
    # Set difference treats NULL as equal, so rows with NULL parts compare too.
    assert got.subtract(batch).count() == 0
    assert batch.subtract(got).count() == 0


def _forecast_rows(spark, rows):
    schema = ", ".join(f"{c} {t}" for c, t in zip(MATCH_FORECAST_COLUMNS, [
        "string", "timestamp_ntz", "string", "string", "string"] + ["decimal(8,2)"] * 3
        + ["decimal(3,2)"] * 6 + ["decimal(8,1)"] * 3))
    full = [tuple(r) + (None,) * (len(MATCH_FORECAST_COLUMNS) - len(r)) for r in rows]
    return spark.createDataFrame(full, schema)


def test_forecast_store_replaces_only_today(spark, scratch_dir):
    table = f"{scratch_dir}/forecast"
    today = AS_OF.date()
    old = _forecast_rows(spark, [
        ("1", AS_OF - _dt.timedelta(days=1), "핸디캡", "H", "A", d(1.5)),
        ("2", AS_OF, "핸디캡", "H", "A", d(1.6)),
        ("3", None, "핸디캡", "H", "A", d(1.7))])
    stores.store_forecast(old, table, _dt.date(2026, 1, 1), f"{scratch_dir}/stage0")
    assert spark.read.parquet(table).count() == 3
    empty = old.limit(0)
    stores.store_forecast(empty, table, today, f"{scratch_dir}/stage1")
    left = sorted(r.game_number for r in spark.read.parquet(table).collect())
    assert left == ["1", "3"]


def test_forecast_store_rerun_is_unchanged(spark, scratch_dir):
    table = f"{scratch_dir}/forecast"
    new = _forecast_rows(spark, [
        ("5", AS_OF + _dt.timedelta(days=1), "승1패", "H", "A", d(1.5)),
        ("6", AS_OF, "핸디캡", "H", "A", d(1.6))])
    stores.store_forecast(new, table, AS_OF.date(), f"{scratch_dir}/s1")
    first = sorted(map(tuple, spark.read.parquet(table).collect()))
    stores.store_forecast(new, table, AS_OF.date(), f"{scratch_dir}/s2")
    second = sorted(map(tuple, spark.read.parquet(table).collect()))
    assert first == second and len(first) == 2


def test_team_strength_day_is_replaced(spark, scratch_dir):
    table = f"{scratch_dir}/strength"
    a = spark.createDataFrame([("T", 1)], "team_code string, v int")
    b = spark.createDataFrame([("T", 2), ("U", 3)], "team_code string, v int")
    stores.store_team_strength(a, table, AS_OF.date())
    stores.store_team_strength(a, table, _dt.date(2026, 4, 25))
    out = stores.store_team_strength(b, table, AS_OF.date())
    assert sorted(r.v for r in out.collect()) == [2, 3]
    assert spark.read.parquet(table).count() == 3


def test_stream_without_open_markets_is_empty(spark, sf0001):
    assert queries.stream_market_analysis(spark, sf0001, as_of=_dt.datetime(2100, 1, 1)).isEmpty()


def test_damaged_snapshots_raise(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/state/finished")
    with open(f"{scratch_dir}/state/finished/part-0.parquet", "w") as file:
        file.write("not a table")  # made up for the test: a damaged file
    with pytest.raises(Exception):
        ss.latest_picks(spark, f"{scratch_dir}/state", f"{scratch_dir}/picks.parquet")
