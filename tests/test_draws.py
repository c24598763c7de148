"""Draws that hash candidates in arrays give the digests and rows of the plain way."""

import hashlib

import pytest
from oddsmith.operators import picks
from oddsmith.sources.ingest import ingest_market_results
from oddsmith.sources.tables import table_path


def test_loaded_history_is_not_sorted_by_file(spark, sf0001, scratch_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        loaded = ingest_market_results(spark, table_path(sf0001, "market_results"), f"{scratch_dir}/history", f"{scratch_dir}/rejected")
        plan = loaded._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
