"""Scalar column helpers: text keys, exact decimal ratios, clamps, clock literals.

Everything here returns a `Column` built from built-in functions, so it runs
inside whole-stage code generation with no Python in the executors.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci_key(c: str | Column) -> Column:
    """Comparison key that ignores case and trailing spaces, NULL kept NULL.

    Stands in for a case-insensitive, pad-space collation while keeping the
    column a plain string, so joins on it still plan as hash joins.
    """
    return F.lower(F.rtrim(col_or(c)))


def nospace_key(c: str | Column) -> Column:
    """Comparison key with every space removed, ignoring case."""
    return F.lower(F.replace(col_or(c), F.lit(" "), F.lit("")))


def strip_spaces(c: str | Column) -> Column:
    """The text with every space removed."""
    return F.replace(col_or(c), F.lit(" "), F.lit(""))


def first_token(c: str | Column) -> Column:
    """Text before the first space (the whole text when it has none)."""
    return F.substring_index(col_or(c), " ", 1)


def ts_literal(value: _dt.datetime) -> Column:
    """A zone-free timestamp literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_literal(value: _dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """round(num / den, places) on exact decimals, half away from zero.

    NULL when the divisor is zero or NULL. Counts are cast to decimals first so
    the quotient is exact before rounding, never a double.
    """
    n = col_or(num).cast("decimal(20,0)")
    d = col_or(den).cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), places)


def decimal_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """round(num / den, places) for decimal operands, NULL on a zero divisor."""
    return F.round(F.try_divide(col_or(num), col_or(den)), places)


def cap(c: str | Column, hi) -> Column:
    """Upper clamp that keeps NULL (unlike `least`, which would return `hi`)."""
    c = col_or(c)
    return F.when(c >= F.lit(hi), F.lit(hi)).otherwise(c)


def parse_day(c: str | Column) -> Column:
    """Parse a `YYYY-MM-DD` text date, zero padding optional; NULL if unparseable."""
    return F.try_to_date(col_or(c), "yyyy-M-d")


def yyyymmdd_to_date(c: str | Column) -> Column:
    """Parse a `YYYYMMDD` number into a date; NULL if it is not a valid day."""
    return F.try_to_date(F.lpad(col_or(c).cast("string"), 8, "0"), "yyyyMMdd")


def yyyymmdd(value: _dt.date) -> int:
    return value.year * 10000 + value.month * 100 + value.day
