"""Writing tables: whole-table replace, per-day replace, snapshots and appends.

Parquet folders are immutable as far as these jobs are concerned: a job never
overwrites a path it is reading. Updated state goes to a new location (a
snapshot), and the folder written also cuts the lineage of the plan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace everything at `path` with `df`'s rows; return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a location of its own (overwriting only a previous attempt
    of the same step) and return it read back, with a short lineage."""
    return replace_table(df, path)


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read_or_none(spark, path: str, schema=None) -> DataFrame | None:
    """The table at `path`, or None when the path doesn't exist; other errors are raised."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace exactly the partitions present in `df` (others stay as they are).

    A task writes up to ten partitions side by side, and sorts its rows only if
    it meets more. So memory doesn't grow with the rows of a task.
    """
    conf = df.sparkSession.conf
    before = conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, "10")
    try:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(path))
    finally:
        conf.set(_OPEN_FILES, before)


def replace_day(df: DataFrame, path: str, partition_col: str, day: _dt.date) -> None:
    """Replace one day's partition with `df`'s rows of that day, clearing it
    even when there are none (a static overwrite of that partition folder)."""
    (df.filter(F.col(partition_col) == F.lit(day.isoformat()).cast("date"))
     .drop(partition_col)
     .write.mode("overwrite").parquet(f"{path}/{partition_col}={day.isoformat()}"))
