"""Hand-computed cases for the market analysis, strength, forecast, quota,
settlement and renaming rules."""

import datetime as _dt
import re
from decimal import Decimal as D

from pyspark.sql import functions as F

from oddsmith import schemas
from oddsmith.operators import forecast, odds, picks, strength
from tests.builders import (AS_OF, d, frame, market, markets_df, pick, picks_df, result,
                            results_df)


def _history_5_of_8_kbo_1_of_4_mlb():
    rows = [result(game_result="승") for _ in range(5)] + [result(game_result="패") for _ in range(3)]
    rows += [result(league="MLB", game_result="승")] + [result(league="MLB", game_result="패") for _ in range(3)]
    return rows


def test_league_and_overall_rates_and_values(spark):
    ma = odds.market_analysis(markets_df(spark, [market()]),
                              results_df(spark, _history_5_of_8_kbo_1_of_4_mlb())).first()
    assert (ma.win_league_games, ma.win_league_hits, ma.win_league_rate) == (8, 5, D("0.63"))
    assert ma.win_league_ev == D("1340.00")
    assert (ma.win_all_games, ma.win_all_hits, ma.win_all_rate) == (12, 6, D("0.50"))
    assert ma.win_all_ev == D("-1000.00")


def test_unseen_price_keeps_row_with_nulls_and_draw_guard(spark):
    ma = odds.market_analysis(markets_df(spark, [market(odds_win=7.77, odds_draw=1, odds_lose=7.78)]),
                              results_df(spark, [result(odds_draw=1)])).first()
    assert ma.win_league_games is None and ma.win_all_rate is None
    assert ma.draw_league_games is None and ma.draw_all_games is None


def test_sides_without_a_price_take_no_part_in_the_lookup(spark):
    open_now = [market(), market(game_number="2", odds_draw=3.1), market(game_number="3", odds_win=None, odds_draw=None, odds_lose=None)]
    ma = odds.market_analysis(markets_df(spark, open_now), results_df(spark, [result(odds_draw=3.1)]))
    assert {r.game_number: (r.win_league_games, r.draw_league_games, r.lose_league_games) for r in ma.collect()} == {
        "1": (1, None, 1), "2": (1, 1, 1), "3": (None, None, None)}
    # Rows are dropped before the join, not after it.
    assert re.search(r"Filter \(isnotnull\(_price#\d+\) OR \(_side#\d+ = win\)\)", ma._jdf.queryExecution().optimizedPlan().toString())


def test_count_and_rate_rules_differ(spark):
    hist = [result(bet_option="승무패", game_result=r, odds_lose=2.0) for r in ("패", "패", "승", "무")]
    ma = odds.market_analysis(markets_df(spark, [market(bet_option="승무패", odds_draw=3.1)]),
                              results_df(spark, hist)).first()
    assert ma.lose_league_hits == 2 and ma.lose_league_rate == D("0.00")
    assert ma.lose_all_rate == D("0.50")


def test_cancelled_and_unplayed_count_as_games(spark):
    hist = [result(game_result=r) for r in ("승", "승", "취소", "경기전")]
    ma = odds.market_analysis(markets_df(spark, [market()]), results_df(spark, hist)).first()
    assert ma.win_league_rate == D("0.50")


def test_zero_win_price_reaches_other_sides_buckets(spark):
    hist = [result(odds_win=1.80, odds_draw=3.00, odds_lose=2.00, game_result="패")]
    ma = odds.market_analysis(markets_df(spark, [market(odds_win=0, odds_draw=3.3, odds_lose=2.1)]),
                              results_df(spark, hist)).first()
    assert (ma.win_league_games, ma.win_league_hits, ma.win_league_rate) == (1, 1, D("1.00"))
    assert (ma.win_all_games, ma.win_all_hits, ma.win_all_rate) == (2, 1, D("0.50"))


def test_identical_markets_collapse_and_multiply_overall(spark):
    out = odds.market_analysis(markets_df(spark, [market(), market()]),
                               results_df(spark, _history_5_of_8_kbo_1_of_4_mlb())).collect()
    assert len(out) == 1
    assert (out[0].win_all_games, out[0].win_all_hits, out[0].win_all_rate) == (24, 12, D("0.50"))
    assert out[0].win_league_games == 8


def test_expected_value_uses_rounded_rate(spark):
    df = spark.createDataFrame([(D("0.63"), D("1.80"))], "rate decimal(3,2), odds decimal(8,2)")
    assert df.select(odds.ev("rate", "odds")).first()[0] == D("1340.00")


def test_strength_multiplier_from_factor_scores(spark):
    rows = [("T", f, None, D(s)) for f, s in [("recent_form", "60"), ("batting", "90.42"),
                                             ("era", "94.45"), ("head_to_head", "55.6"),
                                             ("runs_scored", "52"), ("runs_allowed", "-46")]]
    factors = spark.createDataFrame(rows, "team_code string, factor string, raw_value decimal(12,3), score decimal(12,3)")
    r = strength.team_strength(factors).first()
    assert r.total == D("306.470") and r.multiplier == D("1.022")
    twice = factors.unionByName(factors.filter(F.col("factor") == "head_to_head"))
    r2 = strength.team_strength(twice).first()
    assert r2.total == D("362.070") and r2.multiplier == D("1.207")


def test_multiplier_rounds_before_adding_one(spark):
    f = spark.createDataFrame([("T", "era", None, D("299.85"))],
                              "team_code string, factor string, raw_value decimal(12,3), score decimal(12,3)")
    assert strength.team_strength(f).first().multiplier == D("0.999")


def test_batting_and_era_scores(spark):
    lines = spark.createDataFrame(
        [(1, "HOME", "X", "T", 10, 85, 310, 0, D("0")), (2, "AWAY", "T", "X", 11, 0, 0, 38, D("81"))],
        "snapshot_id long, side string, team_code string, opponent_code string, line_id long, "
        "hit int, ab int, er int, inn decimal(6,2)")
    teams = spark.createDataFrame([("T", "Tee Club", "KBO", "야구")], schemas.TEAMS)
    b = strength.batting_factor(lines, teams).first()
    e = strength.era_factor(lines, teams).first()
    assert (b.avg, b.score) == (D("0.274"), D("90.420"))
    assert (e.era, e.score) == (D("4.22"), D("94.45"))


def test_forecast_percentages_per_option(spark):
    rates = spark.createDataFrame(
        [(opt, "T", D("0.62"), None, D("0.25"), D("0.58"), None, D("0.27")) for opt in ("핸디캡", "승1패", "승패")],
        "bet_option string, team_code string, win_league_rate decimal(3,2), draw_league_rate decimal(3,2), "
        "lose_league_rate decimal(3,2), win_all_rate decimal(3,2), draw_all_rate decimal(3,2), lose_all_rate decimal(3,2)")
    strong = spark.createDataFrame([("T", D("1.022"))], "team_code string, multiplier decimal(8,3)")
    out = {r.bet_option: (r.win_pct, r.draw_pct, r.lose_pct)
           for r in forecast.adjusted_probabilities(rates, strong).collect()}
    assert out["핸디캡"] == (D("61.3"), None, D("38.7"))
    assert out["승1패"] == (D("61.3"), D("12.1"), D("26.6"))
    assert out["승패"] == (D("61.3"), None, None)


def _quota_inputs(spark):
    payments = frame(spark, schemas.PAYMENTS, [dict(pay_id=60, user_id="u1", prod_id=2, pick_cnt=9, status="PAID ")])
    products = frame(spark, schemas.PRODUCTS, [dict(prod_id=2, prod_nm="Three", price=D("9000.00"),
                                                     pick_mp=d(1.80), pick_cnt=3)])
    held = picks_df(spark, [
        pick(pick_id=1, pick_seq=1, pick_result="적중", game_result="승"),
        pick(pick_id=2, pick_seq=2, pick_result="비적중", game_result="패"),
        pick(pick_id=3, pick_seq=3, pick_result="취소", game_result="취소"),
    ])
    return payments, products, held


def test_quota_refunds_and_next_sequence(spark):
    payments, products, held = _quota_inputs(spark)
    assert picks.remaining_quota(payments, products, held, "v1").count() == 0
    v2 = picks.remaining_quota(payments, products, held, "v2").first()
    assert (v2.remaining, v2.next_seq) == (2, 4)


def test_signal_band(spark):
    rows = [("a", D("0.60"), D("0.70")), ("b", D("1.00"), D("0.99")), ("c", D("0.59"), None)]
    analysis = spark.createDataFrame(
        [(g, "핸디캡", w, l, d(1.5), d(0), d(2.5), "2", "KBO", "야구", "H", "A") for g, w, l in rows],
        "game_number string, bet_option string, win_league_rate decimal(3,2), lose_league_rate decimal(3,2), "
        "odds_win decimal(8,2), odds_draw decimal(8,2), odds_lose decimal(8,2), round string, league string, "
        "sport_type string, home_team string, away_team string")
    got = {r.game_number: r.selection for r in picks.pick_signals(analysis).collect()}
    assert got == {"a": "승", "b": "패"}


def test_minimum_odds_is_inclusive(spark):
    products = frame(spark, schemas.PRODUCTS, [
        dict(prod_id=1, pick_mp=d(1.80), pick_cnt=3), dict(prod_id=2, pick_mp=d(1.81), pick_cnt=3),
        dict(prod_id=3, pick_mp=None, pick_cnt=3)])
    quota = spark.createDataFrame([(10, "u", 1), (11, "u", 2), (12, "u", 3)],
                                  "pay_id long, user_id string, prod_id long")
    signal = spark.createDataFrame(
        [("2", "1", "KBO", "야구", "핸디캡", "H", "A", d(1.8), d(0), d(2.1), "승", d(1.80))],
        "round string, game_number string, league string, sport_type string, bet_option string, "
        "home_team string, away_team string, odds_win decimal(8,2), odds_draw decimal(8,2), "
        "odds_lose decimal(8,2), selection string, selected_odds decimal(8,2)")
    got = [r.pay_id for r in picks.pick_candidates(quota, products, signal).collect()]
    assert got == [10]


def test_held_selection_is_excluded_for_the_user_only(spark):
    cand = spark.createDataFrame(
        [(60, "u1", sel, "7", "1", "KBO", "야구", "핸디캡") for sel in ("승", "패")] +
        [(61, "u2", "승", "7", "1", "KBO", "야구", "핸디캡")],
        "pay_id long, user_id string, selection string, round string, game_number string, "
        "league string, sport_type string, bet_option string")
    held = picks_df(spark, [pick(pay_id=59, user_id="U1 ", selection="승", pick_result="비적중")])
    got = sorted((r.user_id, r.selection) for r in picks.exclude_issued(cand, held).collect())
    assert got == [("u1", "패"), ("u2", "승")]


def test_slate_matches_home_name_without_spaces(spark):
    teams = frame(spark, schemas.TEAMS, [dict(team_code="T1", team_name="Tee Club")])
    m = markets_df(spark, [market(home_team="TeeClub", deadline_date=AS_OF - _dt.timedelta(hours=2)),
                           market(home_team="teeclub ", bet_option="SUM"),
                           market(home_team="TeeClub", league="MLB")])
    got = forecast.todays_slate(m, teams, AS_OF.date()).collect()
    assert [r.team_code for r in got] == ["T1"]
