"""Shards cut from a Hilbert curve through several metadata dimensions.

Rows that lie close in all dimensions lie close on the curve, so each shard
covers a small range of every dimension, and a reader that filters on any of
them can skip most shards by their minimum and maximum.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

from oddsmith.llm.common import in_small_batches, stored


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position on the Hilbert curve of each row of `cells` (coordinates below 2**bits).

    Coordinates are reflected and exchanged from the highest bit down until
    they hold the curve's Gray code, whose bits are then interleaved.
    """
    x = np.array(cells, np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            high = (x[i] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            index = index << 1 | (x[i] >> level & 1)
    return index


def _ordinal(df: DataFrame, name: str) -> Column:
    """The column's values as numbers in the same order, or as bytes if they are texts."""
    kind = df.schema[name].dataType
    if isinstance(kind, (StringType, BinaryType)):
        return F.col(name).cast("binary")
    return F.col(name).cast("double" if isinstance(kind, NumericType) else "timestamp").cast("double")


def _text_cuts(values: DataFrame, parts: int) -> list[bytes]:
    """The `parts` - 1 quantiles of the one column `value`, nulls left out.

    Distinct values are sorted over all tasks with their row counts, so whole
    texts are compared, and only the quantiles come to the driver.
    """
    counts = values.filter("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("rows"))
    ranked = stored(counts.repartitionByRange("value").select("value", "rows", F.spark_partition_id().alias("part")), "text_values")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranked.groupBy("part").agg(F.sum("rows").alias("own")).select(
        "part", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("before"), F.sum("own").over(Window.partitionBy()).alias("total"))
    upto = F.col("before") + F.sum("rows").over(Window.partitionBy("part").orderBy("value"))
    passed = ranked.join(F.broadcast(offsets), "part").withColumn("upto", upto).select(
        "value", F.expr(f"upto * {parts} div total - (upto - rows) * {parts} div total").alias("times"))
    return [bytes(r.value) for r in passed.filter("times > 0").orderBy("value").collect() for _ in range(r.times)][:-1]


def curve_position(df: DataFrame, dimensions: list[str], bits: int = 5) -> Column:
    """The Hilbert index of a row, from cells that hold about equal shares of all rows.

    Each dimension is cut at up to 2**bits - 1 quantiles of its values over the
    whole table; nulls lie in the first cell.
    """
    shares = [i / 2**bits for i in range(1, 2**bits)]
    ordinals = [_ordinal(df, d) for d in dimensions]
    is_text = [isinstance(df.schema[d].dataType, (StringType, BinaryType)) for d in dimensions]
    numbers = df.agg(F.count("*"), *[F.percentile_approx(o, shares, 10_000) for o, text in zip(ordinals, is_text) if not text]).first()
    numeric = iter(numbers[1:])
    cuts = [_text_cuts(df.select(o.alias("value")), 2**bits) if text else next(numeric) for o, text in zip(ordinals, is_text)]

    def cell(ordinal: Column, cut: list[float] | list[bytes] | None) -> Column:
        below = [F.when(ordinal > F.lit(c), n) for n, c in reversed(list(enumerate(cut or [], 1)))]
        return F.coalesce(*below, F.lit(0))

    @F.pandas_udf("long")
    def position(*columns: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack([c.to_numpy() for c in columns], 1), bits))

    return position(*map(cell, ordinals, cuts))


def curve_shards(df: DataFrame, dimensions: list[str], shards: int, tie_breaker: str = "doc_id",
                 bits: int = 5) -> DataFrame:
    """All rows and columns of `df` with `shard` (from 0) and `slot` (from 0 in each shard).

    Rows are sorted along the curve, ties by `tie_breaker`, and cut into runs
    whose lengths differ by one row at most. The sorted rows are stored, so
    positions stay the same if an executor is lost; repeated rows have
    positions of their own. Columns named `shard` or `slot` are replaced. An
    empty table gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    columns = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    packed = in_small_batches(df).select(F.struct(*columns).alias("row"), curve_position(df, dimensions, bits).alias("curve"),
                       F.col(tie_breaker).alias("tie"))
    # Rows are numbered by sorted partition: its number in the upper bits, the position in the lower 33.
    ranked = stored(packed.repartitionByRange("curve", "tie").sortWithinPartitions("curve", "tie")
                    .select("row", F.monotonically_increasing_id().alias("place")), "curve_order")
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranked.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    offsets = counts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
                            F.sum("rows").over(Window.partitionBy()).alias("total"))
    # One row for each partition of the sort: as many as there are shuffle partitions, however many rows.
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return (ranked.join(F.broadcast(offsets), part == F.col("part"))
            .withColumn("rank", rank).withColumn("shard", F.expr(f"rank * {shards} div total").cast("int"))
            .select("row.*", "shard", (F.col("rank") - F.expr(f"(shard * total + {shards - 1}) div {shards}")).alias("slot")))
