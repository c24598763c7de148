"""Small hand-built tables for worked cases. All rows are made up for the tests."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from oddsmith import schemas

AS_OF = _dt.datetime(2026, 4, 26, 12, 0, 0)


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def frame(spark, schema, rows: list[dict]):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def market(**kw) -> dict:
    base = dict(year="2026", round="7", game_number="1", league="KBO", sport_type="야구",
                bet_option="핸디캡", odds_win=d(1.80), odds_draw=d(0), odds_lose=d(2.00),
                home_team="HomeSide", away_team="AwaySide",
                game_date=AS_OF + _dt.timedelta(hours=6), deadline_date=AS_OF + _dt.timedelta(hours=5))
    base.update({k: (d(v) if k.startswith("odds_") else v) for k, v in kw.items()})
    return base


def result(**kw) -> dict:
    base = dict(year="2026", round="3", game_number="9", league="KBO", sport_type="야구",
                bet_option="핸디캡", odds_win=d(1.80), odds_draw=d(0), odds_lose=d(2.00),
                home_team="HomeSide", away_team="AwaySide",
                game_date=_dt.datetime(2026, 3, 1, 18, 30), game_result="승")
    base.update({k: (d(v) if k.startswith("odds_") else v) for k, v in kw.items()})
    return base


def pick(**kw) -> dict:
    base = dict(pick_id=100, pay_id=60, user_id="u1", prod_id=2, pick_seq=1, pick_units=1,
                pay_status="PAID", year="2026", round="7", game_number="1", league="KBO",
                sport_type="야구", bet_option="핸디캡", odds_win=d(1.80), odds_draw=d(0),
                odds_lose=d(2.00), home_team="Home Side", away_team="Away Side", selection="승",
                pick_result="경기 전", flag="N", create_dt=AS_OF, update_dt=AS_OF,
                game_date=None, game_result=None)
    base.update(kw)
    return base


def markets_df(spark, rows):
    return frame(spark, schemas.MARKETS, rows)


def results_df(spark, rows):
    return frame(spark, schemas.MARKET_RESULTS, rows)


def picks_df(spark, rows):
    return frame(spark, schemas.PICKS, rows)
