"""Copy operational tables out of a relational database in parallel ranges.

Each table is split on a numeric column into `num_partitions` ranges between
its current minimum and maximum, so each executor reads one range through its
own connection. Rows outside the bounds are still read (the first and last
ranges are open), so the bounds only shape the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str]) -> tuple[int, int] | None:
    """Minimum and maximum of `column`, computed inside the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_table_ranges(spark: SparkSession, url: str, table: str, column: str,
                      num_partitions: int, properties: dict[str, str]) -> DataFrame:
    """Read `table` split into ranges of `column`."""
    bounds = column_bounds(spark, url, table, column, properties)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=properties)
    lo, hi = bounds
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, num_partitions), properties=properties)


def sync_tables_from_database(spark: SparkSession, url: str, tables: dict[str, str | None],
                              out_dir: str, num_partitions: int = 64,
                              properties: dict[str, str] | None = None) -> dict[str, str]:
    """Copy each table (name -> split column, or None for a single read) to
    Parquet below `out_dir`; returns the written paths."""
    props = properties or {}
    written = {}
    for table, column in tables.items():
        df = (read_table_ranges(spark, url, table, column, num_partitions, props)
              if column else spark.read.jdbc(url, table, properties=props))
        path = f"{out_dir.rstrip('/')}/{table}"
        df.write.mode("overwrite").parquet(path)
        written[table] = path
    return written
