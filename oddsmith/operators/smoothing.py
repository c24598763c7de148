"""Hit rates that never rise with the price."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.operators.odds import BUCKET_KEY

_GROUP = [c for c in BUCKET_KEY if c != "odds"]


def falling_rates(hits: list[int], games: list[int]) -> list[float]:
    """The never rising rates closest to `hits` / `games`, weighted by games.

    Neighbours whose rates rise are pooled until none do. Rates compare as
    whole numbers, so rounding never decides.
    """
    pools: list[list[int]] = []
    for h, g in zip(hits, games):
        pools.append([h, g, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] < pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return [h / g for h, g, size in pools for _ in range(size)]


def monotone_hit_rates(buckets: DataFrame) -> DataFrame:
    """Buckets with a price above 1 and their `smooth_rate` along the price.

    Each sport, option, league and side is smoothed by itself. A task gets one
    row per distinct price, however many games are behind it.
    """

    def smooth(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("odds")
        return group.assign(smooth_rate=falling_rates(group["hits"].tolist(), group["games"].tolist()))

    rows = buckets.filter(F.col("odds") > 1).select(*BUCKET_KEY, "games", "hits")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.groupBy(*_GROUP).applyInPandas(smooth, f"{schema}, smooth_rate double")
