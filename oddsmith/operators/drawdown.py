"""How a user's balance went at its worst.

Picks are sorted by user and time over all tasks, so a user with very many picks
is cut into parts. Every part is added up first; the sums of the parts before it
then give the balance and the number of hits that a part starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.operators.reports import flat_stake_profit, settled_picks
from oddsmith.plans.sinks import write_snapshot
from oddsmith.session import run_dir
from oddsmith import config

_MONEY = "decimal(14,2)"


def user_drawdown(picks: DataFrame) -> DataFrame:
    """Per user (null being one): settled picks, final and lowest balance at
    flat stakes, the largest fall below an earlier balance, and the most misses
    in a row.

    The balance starts at 0 and follows the picks by `create_dt` (null first)
    and `pick_id`. A cancelled pick neither counts as a miss nor ends a run.
    """
    order = ["create_dt", "pick_id"]
    rows = settled_picks(picks).select(
        "user_id", *order, F.coalesce(flat_stake_profit(), F.lit(0)).cast(_MONEY).alias("profit"),
        (F.col("pick_result") == config.PICK_HIT).cast("int").alias("hit"),
        (F.col("pick_result") == config.PICK_MISS).cast("int").alias("miss"))
    rows = write_snapshot(rows.repartitionByRange("user_id", *order).withColumn("part", F.spark_partition_id()),
                          run_dir(picks.sparkSession, "picks_in_order"))
    earlier = Window.partitionBy("user_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    starts = rows.groupBy("user_id", "part").agg(F.sum("profit").alias("own"), F.sum("hit").alias("own_hits")).select(
        F.col("user_id").alias("of"), F.col("part").alias("of_part"), sum_before("own").alias("start"), sum_before("own_hits").alias("hits"))
    placed = rows.join(starts, (F.col("part") == F.col("of_part")) & F.col("user_id").eqNullSafe(F.col("of")))
    so_far = Window.partitionBy("user_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumns({"balance": F.col("start") + F.sum("profit").over(so_far), "run": F.col("hits") + F.sum("hit").over(so_far)})
    placed = placed.withColumn("fall", F.greatest("start", F.max("balance").over(so_far)) - F.col("balance"))
    # Misses between two hits are one run, also across parts.
    runs = placed.groupBy("user_id", "part", "run").agg(
        F.count("*").alias("picks"), F.sum("miss").alias("misses"), F.sum("profit").alias("profit"),
        F.min("balance").alias("lowest"), F.max("balance").alias("highest"), F.max("fall").alias("fall"))
    longest = runs.groupBy("user_id", "run").agg(F.sum("misses").alias("misses")).groupBy("user_id").agg(F.max("misses").alias("losing_run"))
    parts = runs.groupBy("user_id", "part").agg(
        F.sum("picks").alias("picks"), F.sum("profit").alias("profit"), F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"), F.max("fall").alias("fall"))
    peak = F.greatest(F.coalesce(F.max("highest").over(earlier), F.lit(0)), F.lit(0))
    users = parts.withColumn("fall", F.greatest("fall", peak - F.col("lowest"))).groupBy("user_id").agg(
        F.sum("picks").alias("picks"), F.sum("profit").cast(_MONEY).alias("balance"),
        F.least(F.min("lowest"), F.lit(0)).cast(_MONEY).alias("lowest"), F.max("fall").cast(_MONEY).alias("largest_fall"))
    longest = longest.withColumnRenamed("user_id", "of")
    return users.join(longest, F.col("user_id").eqNullSafe(F.col("of"))).drop("of")
