"""Explicit schemas of every table the jobs read or write.

Reading with a declared schema avoids inference passes over the files and
makes a drifted file fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ODDS = DecimalType(8, 2)
RATE = DecimalType(3, 2)
EV = DecimalType(14, 2)

MARKET_KEY = ["year", "round", "game_number", "league", "sport_type", "bet_option"]
PRICES = ["odds_win", "odds_draw", "odds_lose"]
SIDES = ("win", "draw", "lose")


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_KEY_FIELDS = tuple((c, StringType()) for c in MARKET_KEY)
_PRICE_FIELDS = tuple((c, ODDS) for c in PRICES)

MARKETS = _s(
    *_KEY_FIELDS,
    *_PRICE_FIELDS,
    ("home_team", StringType()),
    ("away_team", StringType()),
    ("game_date", TimestampNTZType()),
    ("deadline_date", TimestampNTZType()),
)

MARKET_RESULTS = _s(
    *_KEY_FIELDS,
    *_PRICE_FIELDS,
    ("home_team", StringType()),
    ("away_team", StringType()),
    ("game_date", TimestampNTZType()),
    ("game_result", StringType()),
)

PAYMENTS = _s(
    ("pay_id", LongType()),
    ("user_id", StringType()),
    ("prod_id", LongType()),
    ("pick_cnt", IntegerType()),
    ("status", StringType()),
    ("pay_dt", TimestampNTZType()),
)

PRODUCTS = _s(
    ("prod_id", LongType()),
    ("prod_nm", StringType()),
    ("price", DecimalType(12, 2)),
    ("pick_mp", ODDS),
    ("pick_cnt", IntegerType()),
)

PICKS = _s(
    ("pick_id", LongType()),
    ("pay_id", LongType()),
    ("user_id", StringType()),
    ("prod_id", LongType()),
    ("pick_seq", IntegerType()),
    ("pick_units", IntegerType()),
    ("pay_status", StringType()),
    *_KEY_FIELDS,
    *_PRICE_FIELDS,
    ("home_team", StringType()),
    ("away_team", StringType()),
    ("selection", StringType()),
    ("pick_result", StringType()),
    ("flag", StringType()),
    ("create_dt", TimestampNTZType()),
    ("update_dt", TimestampNTZType()),
    ("game_date", TimestampNTZType()),
    ("game_result", StringType()),
)

TEAMS = _s(
    ("team_code", StringType()),
    ("team_name", StringType()),
    ("league", StringType()),
    ("sport_type", StringType()),
)

TEAM_ALIASES = _s(
    ("team_name_before", StringType()),
    ("team_name", StringType()),
    ("league_name_before", StringType()),
    ("league_name", StringType()),
)

GAMES = _s(
    ("game_date", StringType()),
    ("home_team_code", StringType()),
    ("away_team_code", StringType()),
    ("winner", StringType()),
)

GAME_SNAPSHOTS = _s(
    ("id", LongType()),
    ("gdate", IntegerType()),
    ("a_code", StringType()),
    ("h_code", StringType()),
)

BOXSCORE_LINKS = _s(
    ("game_info_id", LongType()),
    ("boxscore_id", LongType()),
    ("home_line_id", LongType()),
    ("away_line_id", LongType()),
)

PITCHING = _s(
    ("id", LongType()),
    ("hit", IntegerType()),
    ("ab", IntegerType()),
    ("er", IntegerType()),
    ("inn", DecimalType(6, 2)),
)

SCORES = _s(
    ("gdate", IntegerType()),
    ("h_name", StringType()),
    ("a_name", StringType()),
    ("h_score", IntegerType()),
    ("a_score", IntegerType()),
)

TABLES: dict[str, StructType] = {
    "markets": MARKETS,
    "market_results": MARKET_RESULTS,
    "payments": PAYMENTS,
    "products": PRODUCTS,
    "picks": PICKS,
    "teams": TEAMS,
    "team_aliases": TEAM_ALIASES,
    "games": GAMES,
    "game_snapshots": GAME_SNAPSHOTS,
    "boxscore_links": BOXSCORE_LINKS,
    "pitching": PITCHING,
    "scores": SCORES,
}

# Output schemas of the stored tables.
MARKET_ANALYSIS_COLUMNS = [
    "game_number", "sport_type", "league", "bet_option", "home_team", "away_team",
    "odds_win", "odds_draw", "odds_lose",
    *[f"{s}_league_{m}" for s in SIDES for m in ("games", "hits", "rate")],
    *[f"{s}_all_{m}" for s in SIDES for m in ("games", "hits", "rate")],
    *[f"{s}_league_ev" for s in SIDES],
    *[f"{s}_all_ev" for s in SIDES],
    "round",
]

MATCH_FORECAST_COLUMNS = [
    "game_number", "game_date", "bet_option", "home_team", "away_team",
    "odds_win", "odds_draw", "odds_lose",
    *[f"{s}_league_rate" for s in SIDES],
    *[f"{s}_all_rate" for s in SIDES],
    *[f"{s}_pct" for s in SIDES],
]

PICK_COLUMNS = [f.name for f in PICKS.fields]

__all__ = [
    "BooleanType", "DateType", "TABLES", "ODDS", "RATE", "EV", "MARKET_KEY", "PRICES",
    "SIDES", "MARKET_ANALYSIS_COLUMNS", "MATCH_FORECAST_COLUMNS", "PICK_COLUMNS",
]
