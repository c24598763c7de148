"""Queries without a SQL statement of their result, against plain versions."""

import datetime as _dt
import hashlib
import itertools
import math
import random
import re
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddsmith.operators import drawdown, linking, odds
from oddsmith.operators.shifts import best_cuts
from oddsmith.operators.smoothing import falling_rates
from oddsmith.plans import queries
from oddsmith.sources import Tables
from oddsmith.streaming import bursts
from tests.builders import AS_OF, pick, picks_df

FIRST = lambda v: (v is not None, v or 0)


@pytest.fixture(params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_smoothed_rates_are_closest(spark, folder):
    """A mean over any run of prices bounds the smoothed rate: the least of the largest means is it."""
    groups = defaultdict(list)
    for r in queries.monotone_hit_rates(spark, folder).collect():
        groups[r.sport_type, r.bet_option, r.league, r.side].append(r)
    buckets = queries.odds_buckets(spark, folder).filter("odds > 1")
    assert sum(map(len, groups.values())) == buckets.count() and len(groups) > 3
    for rows in groups.values():
        rows.sort(key=lambda r: r.odds)
        hits, games = ([0, *(sum(r[c] for r in rows[:n + 1]) for n in range(len(rows)))] for c in ("hits", "games"))
        mean = lambda i, j: (hits[j + 1] - hits[i]) / (games[j + 1] - games[i])
        if len(rows) <= 60:
            expected = [min(max(mean(i, j) for j in range(k, len(rows))) for i in range(k + 1)) for k in range(len(rows))]
            assert [r.smooth_rate for r in rows] == pytest.approx(expected)
        assert sum(r.games * r.smooth_rate for r in rows) == pytest.approx(hits[-1])
        assert all(a.smooth_rate >= b.smooth_rate for a, b in zip(rows, rows[1:]))


def test_falling_rates_stay():
    assert falling_rates([3, 1, 0], [4, 2, 5]) == [0.75, 0.5, 0.0]
    assert falling_rates([0, 1, 1], [1, 1, 1]) == pytest.approx([2 / 3] * 3)


def _plain_drawdown(rows) -> dict:
    users = defaultdict(list)
    for r in rows:
        if r.pick_result in ("적중", "비적중", "취소"):
            users[r.user_id].append(r)
    out = {}
    for user, own in users.items():
        balance = lowest = peak = fall = Decimal(0)
        run = longest = 0
        for r in sorted(own, key=lambda r: (r.create_dt is not None, r.create_dt or AS_OF, r.pick_id)):
            price = {"승": r.odds_win, "패": r.odds_lose}.get(r.selection)
            balance += {"적중": price - 1 if price is not None else 0, "비적중": -1, "취소": 0}[r.pick_result]
            lowest, peak = min(lowest, balance), max(peak, balance)
            fall = max(fall, peak - balance)
            run = run + 1 if r.pick_result == "비적중" else 0 if r.pick_result == "적중" else run
            longest = max(longest, run)
        out[user] = (len(own), balance, lowest, fall, longest)
    return out


def test_drawdown_equals_one_pass(spark, folder):
    got = {r.user_id: tuple(r)[1:] for r in queries.user_drawdown(spark, folder).collect()}
    assert got == _plain_drawdown(Tables(spark, folder).picks.collect()) and got


def test_drawdown_of_a_user_over_many_tasks(spark):
    states = ["적중", "비적중", "비적중", "취소", "비적중"]
    rows = [pick(pick_id=n, user_id="busy" if n % 3 else None, pick_result=states[n * n % 5 if n < 600 else 1 + n % 2 * 2],
                 create_dt=None if n % 50 == 0 else AS_OF + _dt.timedelta(minutes=n * 7 % 1000), selection=None if n % 11 == 0 else "승")
            for n in range(900)]
    frame = picks_df(spark, rows)
    got = {r.user_id: tuple(r)[1:] for r in drawdown.user_drawdown(frame).collect()}
    assert got == _plain_drawdown(frame.collect())
    assert drawdown.user_drawdown(frame.limit(0)).collect() == []


def test_names_mean_the_likeliest_team(spark):
    teams = spark.createDataFrame([("B", "Red Sox"), ("A", "RedSox"), ("C", "Red"), ("D", "X"), ("E", None)], "team_code string, team_name string")
    names = spark.createDataFrame([("red\tsox (away)",), ("Old",), ("RE",), ("x",), ("",)], "name string")
    final = spark.createDataFrame([(" o ld", "Red Team"), ("OLD", "Zed")], "old_name string, final_name string")
    got = {r.name: r.team_code for r in linking.named_teams(names, teams, final).collect()}
    assert got == {"red\tsox (away)": "A", "Old": "C"}


def _plain_bursts(picks) -> dict:
    users, out = defaultdict(list), {}
    for r in picks:
        if r.user_id is not None and r.create_dt is not None:
            users[r.user_id].append((r.create_dt, r.pay_id))
    for user, own in users.items():
        own.sort(key=lambda x: x[0])
        chains = [[own[0]]]
        for last, now in zip(own, own[1:]):
            if now[0] - last[0] < _dt.timedelta(minutes=20):
                chains[-1].append(now)
            else:
                chains.append([now])
        out |= {(user, c[0][0]): (c[-1][0], len(c), len({p for _, p in c} - {None})) for c in chains if len(c) > 1}
    return out


def test_bursts_don_t_depend_on_batches(spark, folder, scratch_dir):
    picks = Tables(spark, folder).picks
    expected = _plain_bursts(picks.collect())
    # Dealt out by hash, so that every burst is spread over the batches.
    picks.repartition(6, F.hash("pick_id")).write.parquet(f"{scratch_dir}/picks.parquet")
    got = queries.stream_pick_bursts(spark, scratch_dir, max_files_per_trigger=1)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == expected and expected


def test_bursts_over_days_and_exact_gaps(spark):
    at = lambda minutes: _dt.datetime(2026, 1, 1, 23, 30) + _dt.timedelta(minutes=minutes)
    times = [0, 19, 38, 57, 77, 96, 96, 200, 219, 238] + [10_000 + n for n in range(3000)]
    picks = picks_df(spark, [pick(pick_id=n, pay_id=n % 7 or None, user_id="u", create_dt=at(t)) for n, t in enumerate(times)])
    got = bursts.merge_bursts(bursts.picks_as_bursts(picks))
    assert {(r.user_id, r.first_dt): (r.last_dt, r.picks, len(r.purchases)) for r in got.collect()} == _plain_bursts(picks.collect())


def _best_periods(games, hits, penalty):
    """All ways to cut a short series, in exact fractions."""
    n, best = len(games), None
    for cuts in range(1 << (n - 1)):
        starts = [0, *(i + 1 for i in range(n - 1) if cuts >> i & 1)]
        cost = Fraction(penalty) * len(starts)
        for a, b in zip(starts, [*starts[1:], n]):
            rate = Fraction(sum(hits[a:b]), sum(games[a:b]))
            cost += sum(g * (Fraction(h, g) - rate) ** 2 for g, h in zip(games[a:b], hits[a:b]))
        best = min(filter(None, (best, (cost, len(starts), starts))))
    return best[2]


def test_cuts_equal_every_other_cut():
    rng = random.Random(2)
    assert best_cuts(np.array([6, 6]), np.array([6, 0]), 3) == [0]  # both ways cost the same
    for _ in range(60):
        games = [rng.choice([1, 2, 6, 12, 40]) for _ in range(8)]
        hits = [rng.choice([0, g // 2, g]) for g in games]
        assert best_cuts(np.array(games), np.array(hits), 3) == _best_periods(games, hits, 3)


def test_periods_cover_each_series(spark, folder):
    series = defaultdict(list)
    for r in queries.hit_rate_shifts(spark, folder).collect():
        series[r.sport_type, r.bet_option, r.league].append(r)
    settled = Tables(spark, folder).market_results.filter("game_date IS NOT NULL AND rtrim(game_result) IN ('승','무','패','언더','오버','1','①','5','⑤')")
    assert sum(r.games for rows in series.values() for r in rows) == settled.count()
    for rows in series.values():
        rows.sort(key=lambda r: r.first_day)
        assert all(a.last_day < b.first_day for a, b in zip(rows, rows[1:])) and all(r.first_day <= r.last_day for r in rows)


def test_confidence_holds_the_mean(spark, sf001):
    rows = {r.league: r for r in queries.backtest_confidence(spark, sf001).collect()}
    again = {r.league: r for r in queries.backtest_confidence(spark, sf001).collect()}
    assert rows == again and any(r.low is not None for r in rows.values())
    totals = defaultdict(lambda: [0, 0])
    for r in queries.backtest_pick_rule(spark, sf001).filter("hits + misses > 0").collect():
        totals[r.league][0] += r.hits + r.misses
        totals[r.league][1] += r.profit
    assert {k: r.picks for k, r in rows.items()} == {k: v[0] for k, v in totals.items()}
    for league, r in rows.items():
        assert r.mean_profit == pytest.approx(float(totals[league][1]) / r.picks)
        assert r.low is None if r.days < 30 else r.low <= r.mean_profit <= r.high


@pytest.mark.parametrize("legs,top", [(2, 7), (2, 10**6), (3, 40)])
def test_combinations_equal_all(spark, odd_dir, legs, top):
    t = Tables(spark, odd_dir)
    bets = {}
    for r in odds.market_analysis(t.markets, t.market_results, AS_OF).filter("bet_option IN ('핸디캡', '일반')").collect():
        for side, rate, price in (("승", r.win_league_rate, r.odds_win), ("패", r.lose_league_rate, r.odds_lose)):
            if rate is not None and Decimal("0.60") <= rate <= Decimal("0.99"):
                if price is not None and price > 0:
                    bet = (r.round, r.game_number, r.league, r.sport_type, r.bet_option, r.home_team, r.away_team, side, price)
                    plain = lambda s: s and s.replace(" ", "")
                    bets[bet] = (price * rate, (plain(r.round), plain(r.home_team), plain(r.away_team)))
                break
    null_first = lambda bet: tuple((v is not None, v) for v in bet)
    order = sorted(bets, key=null_first)
    if legs == 3:  # all triples of every bet would take too long here
        order = sorted(sorted(order, key=lambda b: -bets[b][0])[:70], key=null_first)
    found = [(-math.prod(bets[b][0] for b in c), n, c) for n, c in enumerate(itertools.combinations(order, legs))
             if len({bets[b][1] for b in c}) == legs]
    expected = [(place, leg, *bet, -value) for place, (value, _, c) in enumerate(sorted(found, key=lambda f: f[:2])[:top], 1)
                for leg, bet in enumerate(c, 1)]
    if top == 10**6:
        top, expected = 300, [r for r in expected if r[0] <= 300]
    got = sorted(map(tuple, queries.best_combinations(spark, odd_dir, legs=legs, top=top).collect()))
    assert got == expected and got
