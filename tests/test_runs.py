"""Bulk rounds under the original quota, and the stored history of the analysis."""

import datetime as _dt
import hashlib

from pyspark.sql import functions as F

from oddsmith.operators import odds
from oddsmith.plans import queries
from oddsmith.sources import Tables

DIGEST_PARTS = ["pay_id", "round", "game_number", "league", "sport_type", "bet_option", "selection"]


def test_analysis_history_keeps_other_runs(spark, sf0001, scratch_dir):
    early, late = _dt.datetime(2025, 9, 1), _dt.datetime(2026, 4, 26, 12)
    queries.market_analysis_history(spark, sf0001, [early, early], scratch_dir)
    both = queries.market_analysis_history(spark, sf0001, [late, early], scratch_dir)
    t = Tables(spark, sf0001)
    for as_of in (early, late):
        at = F.lit(as_of).cast("timestamp_ntz")
        known = t.market_results.filter(F.col("game_date").isNull() | (F.col("game_date") < at))
        expected = odds.market_analysis(t.markets, known, as_of)
        got = both.filter(F.col("as_of") == at).drop("as_of")
        assert got.count() == expected.count() > 0
        assert got.exceptAll(expected.select(*got.columns)).isEmpty()
