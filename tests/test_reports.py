"""Hand-computed cases for the underdog and pick exposure reports. All rows
are made up for the tests."""

import datetime as _dt

from oddsmith.operators import history, reports
from tests.builders import AS_OF, market, markets_df, pick, picks_df, result, results_df


def test_underdog_counts_only_decided_rows_with_two_different_prices(spark):
    rows = [
        result(odds_win=2.50, odds_lose=1.50, game_result="승"),    # underdog (win) won
        result(odds_win=2.50, odds_lose=1.50, game_result="승"),    # repeated row counts again
        result(odds_win=1.40, odds_lose=2.90, game_result="승"),    # favourite won
        result(odds_win=1.40, odds_lose=2.90, game_result="패"),    # underdog (lose) won
        result(odds_win=1.90, odds_lose=1.90, game_result="승"),    # no underdog
        result(odds_win=0, odds_lose=1.90, game_result="패"),       # unused price
        result(odds_win=2.50, odds_lose=1.50, game_result="승 "),   # not an exact result
        result(odds_win=2.50, odds_lose=1.50, game_result="취소"),  # not decided
        result(odds_win=None, odds_lose=1.50, game_result="패"),    # missing price
        result(league="MLB", odds_win=3.00, odds_lose=1.30, game_result="패"),
    ]
    out = {(r.league): (r.decided, r.underdog_wins, r.underdog_rate)
           for r in history.underdog_win_rate(results_df(spark, rows)).collect()}
    assert out == {"KBO": (4, 3, 0.75), "MLB": (1, 0, 0.0)}


def test_exposure_counts_users_purchases_and_units_per_market(spark):
    rows = [
        pick(pick_id=1, user_id="u1", pay_id=60, pick_units=2),
        pick(pick_id=2, user_id="u1", pay_id=61),                   # same user, second purchase
        pick(pick_id=3, user_id="u2", pay_id=70, round="7  "),      # trailing spaces in the key
        pick(pick_id=4, user_id=None, pay_id=80),                   # no user
        pick(pick_id=5, user_id="u3", pay_id=90, selection="패"),   # other selection
        pick(pick_id=6, user_id="u4", pay_id=91, pick_result="적중"),  # settled: not pending
        pick(pick_id=7, user_id="u5", pay_id=92, game_number="2"),  # market not on offer
    ]
    offered = [market(), market(deadline_date=AS_OF + _dt.timedelta(hours=9))]
    out = {(r.game_number, r.selection): (r.pending, r.users, r.purchases, r.units, r.deadline)
           for r in reports.pick_exposure(picks_df(spark, rows), markets_df(spark, offered)).collect()}
    later = AS_OF + _dt.timedelta(hours=9)
    assert out == {
        ("1", "승"): (4, 2, 4, 5, later),
        ("1", "패"): (1, 1, 1, 1, later),
        ("2", "승"): (1, 1, 1, 1, None),
    }
