"""Scalar column expressions.

Money is ``decimal(18,2)``; sums widen to ``decimal(28,2)``. Rounding is
half-up, which is what Spark's ``round`` does for decimals. Day boundaries are
UTC: jobs pin the session time zone to UTC (see ``shoplake.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"

# A string is blank when it is null, empty or white space only.
_BLANK_PATTERN = r"^\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    col = _col(c)
    return col.isNull() | col.rlike(_BLANK_PATTERN)


def not_blank(c: Column | str) -> Column:
    return ~is_blank(c)


def money(c: Column | str) -> Column:
    return _col(c).cast(MONEY)


def round_half_up(c: Column | str, scale: int) -> Column:
    """Half-up rounding (Spark's ``round``) of a decimal or double."""
    return F.round(_col(c), scale)


def div0(a: Column | str, b: Column | str) -> Column:
    """``a / b``, or 0 when the divisor is 0 or either side is null."""
    return F.coalesce(F.try_divide(_col(a), _col(b)), F.lit(0))


def avg_exact(c: Column | str, scale: int) -> Column:
    """Mean of an integer column computed in decimals, rounded half-up."""
    col = _col(c)
    return F.round(F.try_divide(F.sum(col).cast("decimal(20,0)"), F.count(col)), scale)


def mean_half_up(c: Column | str, scale: int) -> Column:
    """Mean of a decimal column (sum over count, in decimals) rounded half-up.

    Spark's ``avg`` on decimals rounds to the input scale + 4 first; dividing
    the exact sum keeps 12 decimals, so the final rounding is exact in
    practice.
    """
    col = _col(c)
    return F.round(F.try_divide(F.sum(col), F.count(col)), scale)


def utc_day(c: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(_col(c))


def utc_day_start(c: Column | str) -> Column:
    """Midnight (UTC) of the timestamp's day, as a timestamp."""
    return F.date_trunc("day", _col(c))
