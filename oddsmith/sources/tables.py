"""Scan the operational tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmith.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table `name` below `base_dir` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Read table `name` as a stream, whether it's one file or a folder of part files.

    The pattern in the path makes the source list what it finds there; a plain
    path would have to be a folder.
    """
    pattern = f"{table_path(base_dir, name)[:-1]}[t]"
    return (spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(pattern))


class Tables:
    """Lazy access to every table of one data folder: `Tables(spark, d).markets`.

    `paths` places single tables elsewhere, such as picks that a job stored;
    None leaves a table in the folder.
    """

    def __init__(self, spark: SparkSession, base_dir: str, **paths: str | None):
        self.spark = spark
        self.base_dir = base_dir
        self.paths = {name: path for name, path in paths.items() if path is not None}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        if name in self.paths:
            return self.spark.read.schema(TABLES[name]).parquet(self.paths[name])
        return read_table(self.spark, self.base_dir, name)
