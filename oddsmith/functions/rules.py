"""Hit rules: when a settled market counts as a hit for its win, draw or lose side.

A rule set holds, for each side, a *count* rule and a *rate* rule. Each rule is
a list of clauses (result values, bet options): the side hits when the stored
result is one of the values and the market's option is one of the options.
The two rules differ on purpose (hit counts and hit rates of the same bucket
are computed differently), so they are kept as data a caller can replace.
Comparison is exact: a result with a trailing space never hits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bet options, as stored.
MONEYLINE = "승패"            # win / lose
THREE_WAY = "승무패"          # win / draw / lose
HANDICAP = "핸디캡"
FRACTIONAL_HANDICAP = "소수핸디캡"
MARGIN_1 = "승1패"            # margin market whose middle outcome is "1"
MARGIN_5 = "승5패"            # margin market whose middle outcome is "5"
TOTALS = "언더오버"           # under / over
STANDARD = "일반"
HALF_THREE_WAY = "전반 승무패"
HALF_HANDICAP = "전반 핸디캡"
HALF_TOTALS = "전반 언더오버"

# Result values, as stored.
WIN, DRAW, LOSE = "승", "무", "패"
UNDER, OVER = "언더", "오버"
MIDDLE_1 = ("1", "①")
MIDDLE_5 = ("5", "⑤")

# The eight win/lose style options, and the same without the first-half handicap.
ALL8 = (MONEYLINE, HANDICAP, MARGIN_1, MARGIN_5, THREE_WAY, HALF_THREE_WAY,
        HALF_HANDICAP, FRACTIONAL_HANDICAP)
ALL7 = tuple(o for o in ALL8 if o != HALF_HANDICAP)
BOTH_TOTALS = (TOTALS, HALF_TOTALS)

Clause = tuple[tuple[str, ...], tuple[str, ...]]


@dataclass(frozen=True)
class SideRule:
    count: tuple[Clause, ...]
    rate: tuple[Clause, ...]


@dataclass(frozen=True)
class RuleSet:
    name: str
    win: SideRule
    draw: SideRule
    lose: SideRule

    def side(self, side: str) -> SideRule:
        return getattr(self, side)


def _middle_clauses() -> tuple[Clause, ...]:
    return ((MIDDLE_1, (MARGIN_1,)), (MIDDLE_5, (MARGIN_5,)))


# Rules of the market analysis table (and of the pick signals built on it).
ANALYSIS_RULES = RuleSet(
    name="analysis",
    win=SideRule(
        count=(((WIN,), ALL8), ((UNDER,), BOTH_TOTALS)),
        rate=(((WIN,), ALL8), ((UNDER,), BOTH_TOTALS)),
    ),
    draw=SideRule(
        count=(((DRAW,), tuple(o for o in ALL8 if o not in (MARGIN_1, MARGIN_5))),
               *_middle_clauses()),
        rate=(((DRAW,), (MONEYLINE, HANDICAP)), *_middle_clauses()),
    ),
    lose=SideRule(
        count=(((LOSE,), ALL8), ((OVER,), BOTH_TOTALS)),
        rate=(((LOSE,), (MONEYLINE, HANDICAP, MARGIN_1, MARGIN_5)),
              ((OVER,), BOTH_TOTALS)),
    ),
)

# Rules of the baseball match forecast.
FORECAST_RULES = RuleSet(
    name="forecast",
    win=SideRule(
        count=(((WIN,), ALL7), ((UNDER,), BOTH_TOTALS)),
        rate=(((WIN,), ALL7), ((UNDER,), BOTH_TOTALS)),
    ),
    draw=SideRule(
        count=(((DRAW,), (MONEYLINE, HANDICAP, THREE_WAY, HALF_THREE_WAY)),
               *_middle_clauses()),
        rate=(((DRAW,), (STANDARD, HANDICAP, THREE_WAY, HALF_THREE_WAY)),
              *_middle_clauses()),
    ),
    lose=SideRule(
        count=(((LOSE,), ALL7), ((OVER,), (TOTALS,))),
        rate=(((LOSE,), ALL7), ((OVER,), BOTH_TOTALS)),
    ),
)


def hit_expr(clauses: tuple[Clause, ...], result: Column, option: Column) -> Column:
    """Boolean column: true when any clause matches; false (never NULL) otherwise."""
    parts = [result.isin(list(values)) & option.isin(list(options))
             for values, options in clauses]
    return F.coalesce(reduce(lambda a, b: a | b, parts), F.lit(False))


def recognised_expr(rules: RuleSet, result: Column, option: Column,
                    extra_values: tuple[str, ...]) -> Column:
    """True when `result` hits some side of `option` under the count rules,
    or is one of `extra_values` (states such as cancelled or not played)."""
    sides = [hit_expr(rules.side(s).count, result, option) for s in ("win", "draw", "lose")]
    return reduce(lambda a, b: a | b, sides) | F.coalesce(
        result.isin(list(extra_values)), F.lit(False))
