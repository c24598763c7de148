"""Season outlook, tuned pick rule, outcome chances and missing picks, against plain versions."""

import datetime as _dt
import itertools
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oddsmith.operators import backtest, chances, picks
from oddsmith.operators.outlook import season_outlook
from oddsmith.operators.ratings import fit_team_ratings
from oddsmith.operators.tuning import LEAST_PRICES, LOWS, tune_pick_rule
from oddsmith.plans import queries
from oddsmith.sources import Tables
from tests.builders import result, results_df

GAMES = "game_date string, home_team_code string, away_team_code string, winner string"
TEAMS = "team_code string, team_name string, league string, sport_type string"


@pytest.fixture(params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_outlook_equals_every_way_the_season_can_end(spark):
    teams = spark.createDataFrame([(c, c, "L", "s") for c in "ABCD"] + [("X", "x", "M", "s"), ("Y", "y", "M", "s"), ("N", "n", None, "s")], TEAMS)
    played = [("2026-04-01", "A", "B", "HOME"), ("2026-04-02", "B", "C", "AWAY"), ("2026-4-3", "C", "A", "HOME"), ("2020-01-01", "B", "A", "HOME"),
              ("2026-04-01", "X", "Y", "HOME")]
    left = [("A", "B"), ("B", "A"), ("B", "C"), ("B", "C"), ("C", "A"), ("A", "C")]
    # Past, other leagues, unknown and undated: not to be played.
    ignored = [("2026-04-25", "A", "B", None), ("2026-05-01", "A", "X", None), ("2026-05-01", "A", "A", None), ("soon", "A", "B", None),
               ("2026-05-01", "N", "A", None), ("2026-05-01", None, "A", None), ("2026-05-01", "B", "A", "DRAW")]
    games = spark.createDataFrame(played + ignored + [("2026-5-01", h, a, None) for h, a in left], GAMES)
    rated = {r.team_code: r for r in fit_team_ratings(games, teams).collect()}
    strength = {c: rated[c].strength if c in rated else 1 for c in "ABCD"}
    odds = [rated["A"].home_factor * strength[h] / strength[a] for h, a in left]
    wins, first, expected = {"A": 1, "B": 0, "C": 2, "D": 0}, Counter(), Counter()
    for ends in itertools.product([True, False], repeat=len(left)):
        chance = math.prod(o / (1 + o) if e else 1 / (1 + o) for o, e in zip(odds, ends))
        final = Counter(wins) + Counter(h if e else a for (h, a), e in zip(left, ends))
        best = [c for c in "ABCD" if final[c] == max(final.values())]
        for c in "ABCD":
            expected[c] += chance * final[c]
            first[c] += chance * (c in best) / len(best)
    got = {r.team_code: r for r in season_outlook(games, teams).collect()}
    assert set(got) == set("ABCD")
    for c, r in got.items():
        assert (r.league, r.wins, r.remaining) == ("L", wins[c], sum(c in pair for pair in left))
        assert r.expected_wins == pytest.approx(expected[c]) and r.first_chance == pytest.approx(first[c], abs=0.01)
    assert season_outlook(games.filter("winner = 'HOME'"), teams).isEmpty()


def test_outlook_shares_one_first_place_per_league(spark, folder):
    total = defaultdict(float)
    rows = queries.season_outlook(spark, folder).collect()
    for r in rows:
        total[r.league] += r.first_chance
    assert total and all(t == pytest.approx(1) for t in total.values())
    assert sorted(rows) == sorted(queries.season_outlook(spark, folder).collect())


def test_tuned_rule_equals_trying_every_rule(spark, folder):
    judged = [r for r in backtest.judged_markets(Tables(spark, folder).market_results).collect()]

    def outcome(r, low, least):
        for side, rate, price in (("승", r._win_rate, r.odds_win), ("패", r._lose_rate, r.odds_lose)):
            if rate is not None and low <= rate <= Decimal("0.99") and price >= least:
                gain = 0 if r.result == "취소" else price - 1 if r.result == side else -1
                return r.markets, gain * r.markets
        return 0, 0

    months = sorted({r.day.replace(day=1) for r in judged})
    totals = {(m, low, least): (0, Decimal(0)) for m in months for low in LOWS for least in LEAST_PRICES}
    for r in judged:
        for low, least in itertools.product(LOWS, LEAST_PRICES):
            key = r.day.replace(day=1), low, least
            totals[key] = tuple(a + b for a, b in zip(totals[key], outcome(r, low, least)))
    usual, expected = (Decimal("0.6"), Decimal(1)), []
    for n, month in enumerate(months):
        past = {rule: sum(totals[m, *rule][1] for m in months[:n]) for rule in itertools.product(LOWS, LEAST_PRICES)}
        rule = min(past, key=lambda rule: (-past[rule], rule)) if n else usual
        expected.append((month, *rule, *totals[month, *rule], totals[month, *usual][1]))
    got = sorted(map(tuple, queries.tune_pick_rule(spark, folder).collect()))
    assert got == expected and len({r[1:3] for r in got}) > 1


def test_tuning_without_markets(spark):
    assert tune_pick_rule(results_df(spark, [])).isEmpty()


def test_chances_are_about_as_good_as_prices(spark, sf001):
    split = _dt.datetime(2026, 3, 1)
    rows = queries.learn_outcome_chances(spark, sf001, split)
    assert rows.count() == rows.select(chances.KEY).distinct().count()
    scored = (Tables(spark, sf001).market_results.filter(F.rtrim("game_result").isin(list(backtest.SCORED_RESULTS)))
              .withColumn("won", F.rtrim("game_result").isin("승", "언더")).alias("m")
              .join(rows.alias("f"), [F.col(f"m.{c}").eqNullSafe(F.col(f"f.{c}")) for c in chances.KEY])
              .select("won", "chance", "m.odds_win", "m.odds_draw", "m.odds_lose").collect())
    loss = price_loss = 0.0
    for r in scored:
        stated = [1 / float(p) if p is not None and p > 1 else 0 for p in r[2:]]
        price = stated[0] / sum(stated)
        assert 0 < r.chance < 1
        loss -= math.log(r.chance if r.won else 1 - r.chance)
        price_loss -= math.log(price if r.won else 1 - price)
    assert len(scored) > 1000 and loss <= 1.01 * price_loss


def test_biased_prices_are_corrected_and_later_results_ignored(spark):
    split = _dt.datetime(2026, 3, 1)
    # Made-up markets: even prices, but nine of ten home sides win under one option.
    past = [result(bet_option=o, round=str(n), odds_win=1.9, odds_lose=1.9, game_date=_dt.datetime(2026, 2, 1), game_result="승 " if n % 10 < most else "패")
            for o, most in (("일반", 9), ("핸디캡", 5)) for n in range(2000)]
    later = [result(bet_option=o, odds_win=w, odds_lose=1.9, game_date=split, game_result=None) for o in ("일반", "핸디캡", None) for w in (1.9, 50)]
    odd = [result(odds_win=None, game_date=split), result(odds_lose=1, game_date=split), result(game_date=None)]

    def forecast(rows):
        df = results_df(spark, rows)
        return {(r.bet_option, float(r.odds_win)): r.chance for r in chances.forecast_chances(df, chances.learn_chances(df, split), split).collect()}

    got = forecast(past + later + odd)
    high = got["일반", 1.9]
    # At the minimum, the wins equal those forecast plus the pull towards the price's own chance.
    assert 2000 * high + chances.TRUST * math.log(high / (1 - high)) == pytest.approx(1800)
    assert len(got) == 6 and got["핸디캡", 1.9] == pytest.approx(0.5)
    assert got[None, 1.9] == pytest.approx(0.5) and got[None, 50.0] == pytest.approx(1.9 / 51.9)
    assert got["일반", 50.0] < got["일반", 1.9]
    assert forecast(past + [dict(r, game_result="패") for r in later] + odd) == got
    assert forecast(later) and forecast(past) == {}
