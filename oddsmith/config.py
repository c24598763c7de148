"""Default parameters of the jobs.

The operational system these jobs replace hard-coded these values; here they
are defaults of keyword arguments so callers can change them per run.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

# The data's "now": zone-free local wall time (Asia/Seoul) of a run.
DEFAULT_AS_OF = _dt.datetime(2026, 4, 26, 12, 0, 0)

# Year written into newly issued picks and required of held picks.
PICK_YEAR = "2026"

# Payments with an id at or below this value are never served.
MIN_PAY_ID_EXCLUSIVE = 53

# Pending picks below this id are never settled.
MIN_SETTLE_PICK_ID = 18

# Games before this day get renamed team and league names.
ALIAS_CUTOFF = _dt.date(2026, 4, 22)

# The baseball season window used by head-to-head and home/away records.
SEASON_START = _dt.date(2025, 3, 22)
SEASON_END = _dt.date(2035, 10, 31)

# League-rate band (inclusive) that turns an analysed market into a pick signal.
PICK_BAND = (Decimal("0.60"), Decimal("0.99"))

# Products whose minimum odds are at or above this value are never served.
MAX_MIN_ODDS = Decimal("3.5")

# Team strength: number of recent home fixtures, and the snapshot look-back.
FORM_WINDOW = 10
SNAPSHOT_DAYS = 12

# All-star sides that appear in score rows but are not teams.
ALL_STAR_SIDES = ("드림", "나눔")

# Result and pick-state literals, exactly as stored.
RESULT_CANCELLED = "취소"          # a cancelled game
RESULT_NOT_PLAYED = "경기전"       # not played yet (no space)
PICK_PENDING = "경기 전"           # pending pick (with a space)
PICK_HIT = "적중"
PICK_MISS = "비적중"
PICK_CANCELLED = "취소"
SELECT_WIN = "승"
SELECT_LOSE = "패"

# Sport and league of the match forecast.
FORECAST_SPORT = "야구"
FORECAST_LEAGUE = "KBO"
# Options left out of the forecast slate: the total-sum market and bare first half.
FORECAST_EXCLUDED_OPTIONS = ("SUM", "전반")

# Options that can become pick signals: handicap and standard.
PICKABLE_OPTIONS = ("핸디캡", "일반")
