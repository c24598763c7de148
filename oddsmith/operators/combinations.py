"""Combination bets with the highest expected return."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from heapq import heappush, heappushpop

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmith import config
from oddsmith.functions.columns import strip_spaces
from oddsmith.operators.picks import pick_signals

BET = ["round", "game_number", "league", "sport_type", "bet_option", "home_team", "away_team", "selection", "selected_odds"]


def combinations(values: list[int], games: list, legs: int, top: int) -> Iterator[tuple[int, tuple[int, ...]]]:
    """Value and positions of combinations of `legs` bets on different games: the `top` best and some worse ones.

    `values` fall. Once `top` are found, a start is given up when even its next
    bet repeated for all missing legs would stay below them; equals are kept.
    """
    found: list[int] = []  # a heap of the `top` best values so far

    def search(start: int, chosen: tuple[int, ...], value: int) -> Iterator[tuple[int, tuple[int, ...]]]:
        missing = legs - len(chosen)
        if not missing:
            (heappush if len(found) < top else heappushpop)(found, value)
            yield value, chosen
            return
        for n in range(start, len(values)):
            if len(found) >= top and value * values[n] ** missing < found[0]:
                return
            if all(games[n] != games[m] for m in chosen):
                yield from search(n + 1, (*chosen, n), value * values[n])

    return search(0, (), 1)


def best_combinations(analysis: DataFrame, legs: int = 3, top: int = 100) -> DataFrame:
    """The `top` combinations of `legs` pick signals on different games, one row per leg.

    A bet's value is its price times its league's hit rate, a combination's the
    product of its bets'. A bet can't be part of the best if enough games offer
    a better one instead, so only the best games are searched and, of each, the
    best bets: `top` * (`top` + `legs` - 1) at most, however many signals there are.
    """
    rate = F.when(F.col("selection") == config.SELECT_WIN, F.col("win_league_rate")).otherwise(F.col("lose_league_rate"))
    game = F.struct(*[strip_spaces(c).alias(c) for c in ("round", "home_team", "away_team")])
    # Prices and rates have two decimals each, so values are whole ten-thousandths.
    bets = (pick_signals(analysis, also=["win_league_rate", "lose_league_rate"]).filter(F.col("selected_odds") > 0)
            .select(*BET, (F.col("selected_odds") * rate * 10_000).cast("long").alias("value"), game.alias("game")).distinct())
    order = F.struct((-F.col("value")).alias("value"), *BET)
    games = bets.groupBy("game").agg(F.min(order).alias("best")).orderBy("best").limit(top + legs - 1).select("game")
    chosen = (bets.join(games, "game", "left_semi")
              .withColumn("_n", F.row_number().over(Window.partitionBy("game").orderBy(order))).filter(F.col("_n") <= top)
              .select(*BET, "value", F.to_json("game", {"ignoreNullFields": "false"}).alias("game")))

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        rows = sorted(((int(r.value), tuple((v is not None, v) for v in (getattr(r, c) for c in BET)), r.game)
                       for r in frame.itertuples()), key=lambda r: (-r[0], r[1]))
        values, bets, own = zip(*rows)
        best = sorted((-value, sorted(bets[n] for n in places)) for value, places in combinations(list(values), own, legs, top))[:top]
        return pd.DataFrame([(place, leg, *(v for _, v in bet), Decimal(-value).scaleb(-4 * legs))
                             for place, (value, members) in enumerate(best, 1) for leg, bet in enumerate(members, 1)],
                            columns=["place", "leg", *BET, "value"])

    texts = ", ".join(f"{c} string" for c in BET[:-1])
    return chosen.groupBy().applyInPandas(
        search, f"place int, leg int, {texts}, selected_odds decimal(8,2), value decimal(38,12)")
