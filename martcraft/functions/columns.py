"""Reusable column expressions.

All helpers return ``Column`` objects made of built-in functions, so they stay
inside whole-stage code generation.  Money stays decimal until the edge of a
mart; ratios are computed in decimal and rounded half up before the final cast
to double, so results do not depend on partition order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

# Leading/trailing white space of any kind: ASCII and Unicode separators,
# the information separators 0x1C-0x1F and NEL.
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
_STRIP_PATTERN = rf"^{_WS}+|{_WS}+$"

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: str | Column) -> Column:
    """Parse text written exactly as a real ``yyyy-MM-dd`` date, else null."""
    c = col(c)
    return F.when(c.rlike(_ISO_DATE), F.call_function("try_to_date", c, F.lit("yyyy-MM-dd")))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, Unicode spaces)."""
    return F.regexp_replace(col(c), _STRIP_PATTERN, "")


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing ASCII spaces only (SQL TRIM semantics)."""
    return F.trim(col(c))


def exact_true_flag(c: str | Column) -> Column:
    """Text flag that is true exactly for True, TRUE, true or 1; false otherwise."""
    return F.coalesce(col(c).isin("True", "TRUE", "true", "1"), F.lit(False))


def round_half_up(c: str | Column, scale: int) -> Column:
    """Round half up (decimal semantics) and return a double."""
    return F.round(col(c), scale).cast("double")


def ratio(num: str | Column, den: str | Column, scale: int, factor: int = 1) -> Column:
    """round(factor * num / den, scale), half up and rounded once; null when den is 0 or null.

    The operand types leave the quotient 16 decimals, so the rounding sees the
    exact value for every denominator below 10 ** (15 - scale).
    """
    n = (col(num) * F.lit(factor)).cast("decimal(22,4)")
    d = col(den).cast("decimal(22,4)")
    return F.round(F.try_divide(n, F.nullif(d, F.lit(0))), scale).cast("double")


def mean(c: str | Column, scale: int) -> Column:
    """Aggregate: the mean of the non-null values, rounded half up once from their exact sum and count."""
    return ratio(F.sum(c), F.count(c), scale)


def pct(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """Percentage 100*num/den rounded half up; null when den is 0 or null."""
    return ratio(num, den, scale, factor=100)


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (timestamp_ntz; time-zone free)."""
    return F.extract(F.lit("DAY"), col(end) - col(start))


def month_str(c: str | Column) -> Column:
    """Month label 'yyyy-MM'."""
    return F.date_format(col(c), "yyyy-MM")


def date_lit(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def ts_lit(d: dt.date | dt.datetime | str) -> Column:
    """A timestamp_ntz literal for midnight of a date (or the datetime given)."""
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    if not isinstance(d, dt.datetime):
        d = dt.datetime(d.year, d.month, d.day)
    return F.lit(d.isoformat(sep=" ")).cast("timestamp_ntz")
