"""Hand-computed cases for the baseball team figures. All rows are made up for the tests."""

import datetime as _dt
from decimal import Decimal as D

from oddsmith import schemas
from oddsmith.operators import strength
from tests.builders import frame

TODAY = _dt.date(2026, 4, 26)


def _games(spark, *rows):
    names = ("game_date", "home_team_code", "away_team_code", "winner")
    return frame(spark, schemas.GAMES, [dict(zip(names, r)) for r in rows])


def _teams(spark):
    return frame(spark, schemas.TEAMS, [dict(team_code=c, team_name=f"{c} Team", league="KBO", sport_type="야구") for c in "AB"])


def test_form_counts_the_ten_latest_home_fixtures(spark):
    old_wins = [(f"2026-03-0{n}", "A", "B", "HOME") for n in range(1, 4)]
    latest = [(f"2026-04-{n}", "A", "B", "HOME" if n < 14 else None) for n in range(10, 20)]
    got = strength.recent_home_form(_games(spark, *old_wins, *latest, (None, "A", "B", "HOME")), _teams(spark)).collect()
    assert [tuple(r) for r in got] == [("A", 4, 40)]


def test_meetings_at_both_venues_count_for_todays_home_team(spark):
    games = _games(spark, ("2026-04-26", "A", "B", None), ("2026-04-01", "A", "B", "HOME"), ("2025-04-01", "B", "A", "AWAY"),
                   ("2025-03-21", "A", "B", "HOME"), ("2026-04-26", "A", "Z", None))
    got = strength.head_to_head(games, _teams(spark), TODAY).collect()
    assert [tuple(r) for r in got] == [("A", "B", 3, 2, D("66.7"))]
    record = strength.home_away_record(games, _teams(spark)).orderBy("team_code").collect()
    assert [tuple(r) for r in record] == [("A", 3, 1, 1, 1), ("B", 1, 0, 2, 0)]


def test_latest_capture_of_each_game_in_thirteen_days(spark):
    rows = [(1, 20260414), (2, 20260414), (3, 20260413), (4, 20260427), (5, 20260426)]
    snapshots = frame(spark, schemas.GAME_SNAPSHOTS, [dict(id=i, gdate=g, a_code="A", h_code="B") for i, g in rows])
    assert {r.id for r in strength.latest_snapshots(snapshots, TODAY).collect()} == {2, 5}
