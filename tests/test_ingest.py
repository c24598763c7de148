"""Ingest: validated loading is idempotent per file; box-score dates are typed
and unparseable ones are counted."""

from pyspark.sql import functions as F

from oddsmith.sources import Tables
from oddsmith.sources import ingest
from oddsmith.sources.tables import table_path


def test_market_result_ingest_rerun_adds_nothing_twice(spark, odd_dir, scratch_dir):
    raw = table_path(odd_dir, "market_results")
    history, quarantine = f"{scratch_dir}/history", f"{scratch_dir}/quarantine"
    first = ingest.ingest_market_results(spark, raw, history, quarantine).count()
    second = ingest.ingest_market_results(spark, raw, history, quarantine).count()
    source = Tables(spark, odd_dir).market_results
    key_present = F.lit(True)
    for c in ("year", "round", "game_number", "league", "sport_type", "bet_option"):
        key_present = key_present & F.col(c).isNotNull()
    no_negative = ~F.coalesce((F.col("odds_win") < 0) | (F.col("odds_draw") < 0)
                              | (F.col("odds_lose") < 0), F.lit(False))
    valid = source.filter(key_present & no_negative).count()
    assert first == second == valid
    assert spark.read.parquet(history).count() == valid
    rejected = spark.read.parquet(quarantine)
    assert rejected.count() == source.count() - valid
    assert rejected.filter(F.col("reason").isNull()).count() == 0


def test_box_score_dates_are_typed_and_counted(spark, odd_dir, scratch_dir):
    games = ingest.ingest_box_scores(spark, odd_dir, scratch_dir)
    source = Tables(spark, odd_dir).games
    assert games.count() == source.count()
    parsed = games.filter(F.col("game_day").isNotNull()).count()
    assert parsed > 0
    report = {r.table: r for r in spark.read.parquet(f"{scratch_dir}/_date_report").collect()}
    assert set(report) == {"games", "game_snapshots", "scores"}
    g = report["games"]
    assert g.rows == source.count()
    assert g.rows - g.missing - g.unparseable == parsed
