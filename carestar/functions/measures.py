"""Column expressions for exact means, shares, bands and calendar parts.

All measures stay in decimal arithmetic until the single final rounding, which goes half away from
zero (``F.round`` on a decimal). Averaging with ``F.avg`` would round decimals to a fixed scale
first and then again, so means are built from ``sum / count`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestar.schema import AGE_BANDS

_COUNT = "decimal(20,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded(value: Column, places: int) -> Column:
    """Round a decimal once, half away from zero, and hand it out as a double."""
    return F.round(value, places).cast("double")


def mean_of_money(c: str | Column) -> Column:
    """Exact mean of a decimal(12,2) money column (sum is decimal(22,2))."""
    col = _col(c)
    return F.try_divide(F.sum(col), F.count(col).cast(_COUNT))


def mean_of_ints(c: str | Column) -> Column:
    """Exact mean of an integer column, as decimal."""
    col = _col(c)
    return F.try_divide(F.sum(col).cast(_COUNT), F.count(col).cast(_COUNT))


def rounded_money_mean(c: str | Column, places: int = 2) -> Column:
    return rounded(mean_of_money(c), places)


def rounded_int_mean(c: str | Column, places: int = 1) -> Column:
    return rounded(mean_of_ints(c), places)


def percent(numerator: str | Column, denominator: str | Column, places: int = 2) -> Column:
    """``numerator * 100 / denominator`` computed exactly and rounded once; null on a zero base."""
    num = _col(numerator).cast(_COUNT) * F.lit(100)
    den = _col(denominator).cast(_COUNT)
    return rounded(F.try_divide(num, F.when(den != 0, den)), places)


def percent_change(current: str | Column, base: str | Column, places: int = 2) -> Column:
    """``(current - base) * 100 / base`` on exact decimals; null when either is null or base is 0."""
    cur = _col(current)
    b = _col(base)
    return rounded(F.try_divide((cur - b) * F.lit(100), F.when(b != 0, b)), places)


def no_negative_zero(c: Column) -> Column:
    """Map -0.0 to 0.0 so a rounded score never reads as negative zero."""
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def age_band(c: str | Column) -> Column:
    """Label of the age band; null for a null or negative age."""
    age = _col(c)
    expr = None
    for low, high, label in AGE_BANDS:
        cond = age >= low if high is None else age.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def month_name(c: str | Column) -> Column:
    """Full English month name such as ``September``, with no padding."""
    return F.date_format(_col(c), "MMMM")


def visitor_type(visits: str | Column) -> Column:
    v = _col(visits)
    return F.when(v == 1, F.lit("One-time")).when(v == 2, F.lit("2 visits")).when(v >= 3, F.lit("3+ visits"))


def count_equal(c: str | Column, value: str) -> Column:
    """Rows whose ``c`` equals ``value`` exactly; nulls and other values count as zero."""
    return F.count_if(_col(c) == F.lit(value)).cast("bigint")


def days_between(end: str | Column, start: str | Column) -> Column:
    """Signed whole days from ``start`` to ``end``; null if either is null."""
    return F.datediff(_col(end), _col(start))
