"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.common import stored


def _with_least_neighbour(links: DataFrame) -> DataFrame:
    """`links` (u, v) with the least v of each u as `least`.

    The least ones are stored first, so that Spark may split a node with very
    many links in the join.
    """
    return links.join(stored(links.groupBy("u").agg(F.min("v").alias("least")), "least_neighbours"), "u")


def component_labels(links: DataFrame) -> DataFrame:
    """`node` and `component` (its least node) for every node of `links` (`a`, `b`).

    Each round first ties every node's larger neighbours to its least one, then
    its smaller neighbours; the links turn into one star per component, in a
    number of rounds that grows with the logarithm of the longest path. Rounds
    are stored, so a lost executor repeats one round at most. Links of a node
    with itself are ignored; without links the result is empty.
    """
    now = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                 .distinct(), "links")
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if found == state or not found[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = found
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = stored(_with_least_neighbour(both).filter("v > u")
                       .select(F.col("v").alias("u"), F.least("least", "u").alias("v")).distinct(), "links")
        small = _with_least_neighbour(large)
        now = stored(small.select(F.col("v").alias("u"), F.col("least").alias("v")).filter("u <> v")
                     .unionByName(small.select("u", F.col("least").alias("v"))).distinct(), "links")
