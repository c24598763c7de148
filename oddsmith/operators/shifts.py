"""Days on which the hit rate of a kind of market changed lastingly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith import config
from oddsmith.operators.backtest import SCORED_RESULTS

SERIES = ["sport_type", "bet_option", "league"]
#: Sums closer than this are equal; they are only rounded differently.
_SAME = 1e-9


def best_cuts(games: np.ndarray, hits: np.ndarray, penalty: float) -> list[int]:
    """Where periods start if the squared error of their hit rates, weighted by
    games, plus `penalty` per period is least.

    Among equals the fewest periods count, then the earliest start. Only the
    part hits² / games of the error depends on the cuts. From the last day back,
    the best rest of the series is known for every possible end of a period.
    """
    n = len(games)
    all_games, all_hits = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (games, hits))
    gain, periods, after = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for start in range(n - 1, -1, -1):
        own = (all_hits[start + 1:] - all_hits[start]) ** 2 / (all_games[start + 1:] - all_games[start])
        total = own - penalty + gain[start + 1:]
        equal = np.flatnonzero(total >= total.max() - _SAME * max(1.0, all_hits[-1]))
        end = start + 1 + equal[np.argmin(periods[start + 1:][equal])]
        gain[start], periods[start], after[start] = total[end - start - 1], periods[end] + 1, end
    starts = [0]
    while after[starts[-1]] < n:
        starts.append(int(after[starts[-1]]))
    return starts


def hit_rate_shifts(results: DataFrame, penalty: float = 3.0) -> DataFrame:
    """Periods of steady hit rate of the win side, per sport, option and league (null being a value).

    Settled rows with a date count, repeats too. They are summed per day first,
    so a series has one row per day, however many markets are behind it.
    """
    result = F.rtrim("game_result")
    daily = (results.filter(F.col("game_date").isNotNull() & result.isin(list(SCORED_RESULTS)))
             .groupBy(*SERIES, F.to_date("game_date").alias("day"))
             .agg(F.count("*").alias("games"), F.count_if(result.isin(config.SELECT_WIN, "언더")).alias("hits")))

    def periods(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day").reset_index(drop=True)
        starts = best_cuts(series["games"].to_numpy(), series["hits"].to_numpy(), penalty)
        number = np.searchsorted(starts, np.arange(len(series)), side="right")
        found = series.groupby(number).agg(first_day=("day", "first"), last_day=("day", "last"), games=("games", "sum"), hits=("hits", "sum"))
        found = found.assign(rate=found["hits"] / found["games"], **{c: series[c].iloc[0] for c in SERIES})
        return found[[*SERIES, "first_day", "last_day", "games", "hits", "rate"]]

    return daily.groupBy(*SERIES).applyInPandas(
        periods, ", ".join(f"{c} string" for c in SERIES) + ", first_day date, last_day date, games long, hits long, rate double")
