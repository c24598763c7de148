"""What keeps a purchase from getting its next pick."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith import config
from oddsmith.functions.columns import ci_key
from oddsmith.operators.picks import held_key, held_keys, purchase_quota_ledger


def explain_missing_picks(payments: DataFrame, products: DataFrame, picks: DataFrame, signals: DataFrame,
                          min_pay_id_exclusive: int = config.MIN_PAY_ID_EXCLUSIVE, year: str = config.PICK_YEAR,
                          max_min_odds=config.MAX_MIN_ODDS) -> DataFrame:
    """Every paid purchase with its remaining quota, the signals its product
    admits, those the user already holds, and what follows from them.

    `reason` is the first obstacle: 'no quota', 'no signal' or 'all held';
    without one the purchase is 'ready'. Misses and cancellations give quota
    back.

    Signals are counted per product and held ones per user and product, so no
    pairs of purchase and signal are formed. `signals` is read twice; pass a
    stored frame.
    """
    admitted = products.filter(F.col("pick_mp") < F.lit(max_min_odds)).select("prod_id", F.col("pick_mp").alias("_least"))
    meets = F.col("_least") <= F.col("selected_odds")
    offered = admitted.join(signals, meets).groupBy("prod_id").agg(F.count(F.lit(1)).alias("signals"))
    held = (held_keys(picks, year).distinct()
            .join(signals.select(held_key().alias("_key"), "selected_odds"), "_key")
            .groupBy("_user_key", "selected_odds").agg(F.count(F.lit(1)).alias("_n"))
            .join(admitted, meets).groupBy("_user_key", "prod_id").agg(F.sum("_n").alias("held")))
    none = F.lit(0).cast("bigint")
    reason = (F.when(F.col("remaining") <= 0, "no quota").when(F.col("signals") == 0, "no signal")
              .when(F.col("held") == F.col("signals"), "all held").otherwise("ready"))
    return (purchase_quota_ledger(payments, products, picks, min_pay_id_exclusive)
            .withColumn("_user_key", ci_key("user_id"))
            .join(offered, "prod_id", "left").join(held, ["_user_key", "prod_id"], "left")
            .select("pay_id", "user_id", "prod_id", F.col("remaining_v2").alias("remaining"),
                    F.coalesce("signals", none).alias("signals"), F.coalesce("held", none).alias("held"))
            .withColumn("reason", reason))
