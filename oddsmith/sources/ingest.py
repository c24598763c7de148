"""Loading raw files into typed tables.

Market result files are validated row by row; rejected rows go to a
quarantine table with their reason. Both tables are partitioned by a hash of
the source file and written with dynamic partition overwrite, so loading the
same file again replaces its own rows instead of adding them twice, with no
manifest to keep in step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.columns import parse_day, yyyymmdd_to_date
from oddsmith.plans.sinks import replace_partitions
from oddsmith.schemas import GAME_SNAPSHOTS, GAMES, MARKET_KEY, MARKET_RESULTS, PRICES, SCORES, TABLES


def market_result_problems() -> F.Column:
    """NULL for a valid row, else the reason it is rejected."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in MARKET_KEY]
    negative = [F.when(F.col(c) < 0, F.lit(f"negative {c}")) for c in PRICES]
    reasons = F.array_compact(F.array(*missing, *negative))
    return F.when(F.size(reasons) > 0, F.array_join(reasons, "; "))


def read_with_source(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files with a declared schema, tagging rows with a source-file id."""
    return (spark.read.schema(schema).parquet(path)
            .withColumn("source_id", F.md5(F.col("_metadata.file_path"))))


def ingest_market_results(spark: SparkSession, raw_path: str, history_path: str,
                          quarantine_path: str) -> DataFrame:
    """Validate raw market results; store valid rows in the history and the
    others in quarantine. Returns this load's valid rows (a bag: repeats and
    every result value kept)."""
    raw = read_with_source(spark, raw_path, MARKET_RESULTS).withColumn("reason", market_result_problems())
    replace_partitions(raw.filter(F.col("reason").isNull()).drop("reason"), history_path, "source_id")
    replace_partitions(raw.filter(F.col("reason").isNotNull()), quarantine_path, "source_id")
    loaded = spark.read.parquet(history_path)
    sources = raw.select("source_id").distinct()
    return (loaded.join(F.broadcast(sources), "source_id", "left_semi")
            .select(*[f.name for f in MARKET_RESULTS.fields]))


def ingest_box_scores(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Type the baseball tables: text and YYYYMMDD dates become dates.

    Writes games, game_snapshots and scores with a `game_day` column, links and
    pitching as they are, and a report of unparseable dates per table. Returns
    the typed games.
    """
    def src(name: str, schema) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")

    games = src("games", GAMES).withColumn("game_day", parse_day("game_date"))
    snaps = src("game_snapshots", GAME_SNAPSHOTS).withColumn("game_day", yyyymmdd_to_date("gdate"))
    scores = src("scores", SCORES).withColumn("game_day", yyyymmdd_to_date("gdate"))

    def bad(df: DataFrame, name: str, raw: str) -> DataFrame:
        return df.agg(F.count_if(F.col(raw).isNotNull() & F.col("game_day").isNull()).alias("unparseable"),
                      F.count_if(F.col(raw).isNull()).alias("missing"),
                      F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "*")

    out = out_dir.rstrip("/")
    games.write.mode("overwrite").parquet(f"{out}/games")
    snaps.write.mode("overwrite").parquet(f"{out}/game_snapshots")
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    for name in ("boxscore_links", "pitching"):
        src(name, TABLES[name]).write.mode("overwrite").parquet(f"{out}/{name}")
    typed_games = spark.read.parquet(f"{out}/games")
    report = (bad(typed_games, "games", "game_date")
              .unionByName(bad(spark.read.parquet(f"{out}/game_snapshots"), "game_snapshots", "gdate"))
              .unionByName(bad(spark.read.parquet(f"{out}/scores"), "scores", "gdate")))
    report.coalesce(1).write.mode("overwrite").parquet(f"{out}/_date_report")
    return typed_games.select("game_date", "game_day", "home_team_code", "away_team_code", "winner")
