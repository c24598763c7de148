"""Match forecast: outcome chances of today's KBO markets, from price history
blended across league and overall, scaled by the home team's strength.

Percentages for a market with side rates L (own league) and A (all leagues)
and home multiplier m: p(side) = round((L + A) / 2 * m * 100, 1).
  standard, handicap, totals:  win p(win), draw NULL, lose 100 - p(win)
  1-goal margin (승1패):        win p(win), draw 100 - p(win) - p(lose), lose p(lose)
  any other option:            win p(win), draw and lose NULL
Results are not clamped to 0-100, and the multiplier scales every side alike.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith import config
from oddsmith.functions.columns import ci_key, date_literal, strip_spaces
from oddsmith.functions.rules import FORECAST_RULES, HANDICAP, MARGIN_1, STANDARD, TOTALS
from oddsmith.operators.odds import lookup_hit_stats, odds_buckets, price_lookup
from oddsmith.schemas import MATCH_FORECAST_COLUMNS, SIDES

SLATE_COLUMNS = ["game_number", "game_date", "bet_option", "home_team", "away_team",
                 "odds_win", "odds_draw", "odds_lose", "team_code"]
RATE_COLUMNS = [f"{s}_{scope}_rate" for scope in ("league", "all") for s in SIDES]
PCT = "decimal(8,1)"

# The half-time option also belongs to the margin branch; the slate excludes it.
_TWO_WAY_OPTIONS = (STANDARD, HANDICAP, TOTALS)
_MARGIN_OPTIONS = (MARGIN_1, "전반")


def todays_slate(markets: DataFrame, teams: DataFrame,
                 as_of: _dt.date = config.DEFAULT_AS_OF.date(),
                 sport: str = config.FORECAST_SPORT, league: str = config.FORECAST_LEAGUE,
                 excluded=config.FORECAST_EXCLUDED_OPTIONS) -> DataFrame:
    """KBO baseball markets whose deadline falls on `as_of` (even if passed),
    joined to the home team by name (spaces removed, case and trailing spaces
    ignored). Keeps sport and league for the history lookup."""
    day = as_of.date() if isinstance(as_of, _dt.datetime) else as_of
    slate = markets.filter(
        (F.col("sport_type") == sport) & (F.col("league") == league)
        & ~F.col("bet_option").isin(list(excluded))
        & (F.to_date("deadline_date") == date_literal(day)))
    named = teams.select("team_code", ci_key(strip_spaces("team_name")).alias("_team_key"))
    return (slate.withColumn("_team_key", ci_key("home_team"))
            .join(named, "_team_key")
            .select(*SLATE_COLUMNS, "sport_type", "league"))


def slate_hit_rates(slate: DataFrame, results: DataFrame,
                    sport: str = config.FORECAST_SPORT) -> DataFrame:
    """League and overall hit rates per side for each distinct slate market,
    from that sport's history under the forecast rules."""
    history = results.filter(F.col("sport_type") == sport)
    lookup = price_lookup(odds_buckets(history, FORECAST_RULES), zero_price_fanout=True)
    key = [*SLATE_COLUMNS, "sport_type", "league"]
    distinct = slate.select(*key).distinct()
    return lookup_hit_stats(distinct, lookup, key).select(*SLATE_COLUMNS, *RATE_COLUMNS)


def _pct(side: str, multiplier: Column) -> Column:
    blended = (F.col(f"{side}_league_rate") + F.col(f"{side}_all_rate")) / F.lit(2)
    return F.round(blended * multiplier * F.lit(100), 1).cast(PCT)


def win_percentage(multiplier: Column) -> Column:
    """Chance of a win from the blended win rates and a home multiplier."""
    return _pct("win", multiplier)


def adjusted_probabilities(rates: DataFrame, strength: DataFrame) -> DataFrame:
    """Win, draw and lose percentages from blended rates and the home multiplier."""
    joined = rates.join(strength.select("team_code", "multiplier"), "team_code")
    p_win, p_lose = _pct("win", F.col("multiplier")), _pct("lose", F.col("multiplier"))
    option = F.col("bet_option")
    hundred = F.lit(100)
    draw = F.when(option.isin(list(_MARGIN_OPTIONS)),
                  F.round(hundred - p_win - p_lose, 1))
    lose = (F.when(option.isin(list(_TWO_WAY_OPTIONS)), hundred - p_win)
            .when(option.isin(list(_MARGIN_OPTIONS)), p_lose))
    return joined.withColumns({
        "win_pct": p_win,
        "draw_pct": draw.cast(PCT),
        "lose_pct": lose.cast(PCT),
    })


def match_forecast(markets: DataFrame, results: DataFrame, teams: DataFrame,
                   strength: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF.date()) -> DataFrame:
    """The 17-column forecast of every distinct slate market whose home team
    has a strength row."""
    rates = slate_hit_rates(todays_slate(markets, teams, as_of), results)
    return adjusted_probabilities(rates, strength).select(*MATCH_FORECAST_COLUMNS)
