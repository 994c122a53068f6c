"""Exact decimal measures: sums, half-up means and percentages.

Spark's ``avg`` on decimals adds four digits of scale and rounds, so rounding it again to
16 places can round twice. Here a mean is a sum divided by a count in one decimal division
whose result type is already ``decimal(38, 16)``: Spark computes the quotient to 38 or more
significant digits and rounds it half up once to the result scale. A quotient by an integer
count below 10**22 cannot carry the run of nines needed to make that single rounding differ
from rounding the exact value, so the result is the exact mean rounded half up.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(col: Column | str, scale: int) -> Column:
    """Sum a decimal column in ``decimal(38, scale)`` so totals of huge tables cannot overflow."""
    return F.sum(_col(col).cast(T.DecimalType(38, scale)))


def mean_half_up(total: Column, count: Column, scale: int = 16) -> Column:
    """``total / count`` rounded half up (away from zero) to ``scale`` places; NULL when count is 0.

    ``total`` must have at most ``scale`` decimal places.
    """
    num = total.cast(T.DecimalType(38, scale))
    den = count.cast(T.DecimalType(20, 0))
    return F.when(count > 0, (num / den).cast(T.DecimalType(38, scale)))


def exact_mean(col: Column | str, scale: int = 16) -> Column:
    """Aggregate: the exact mean of a decimal column, rounded half up to ``scale`` places."""
    c = _col(col)
    return mean_half_up(exact_sum(c, scale), F.count(c), scale)


def ratio_half_up(part: Column, whole: Column) -> Column:
    """``part / whole`` rounded half up (away from zero) to 4 places; NULL when ``whole`` is 0.

    Both have at most 4 decimal places and 26 digits before them. One integer division of
    the doubled values decides the last digit, so nothing is rounded twice.
    """
    wide = T.DecimalType(30, 4)
    part, whole = part.cast(wide), whole.cast(wide)
    above = F.abs(part) * F.lit(20000).cast(T.DecimalType(5, 0)) + F.abs(whole)
    units = F.call_function("div", above, F.abs(whole) * F.lit(2).cast(T.DecimalType(1, 0)))
    signed = F.when((part < 0) == (whole < 0), units).otherwise(-units)
    return F.when(whole != 0, (signed.cast(T.DecimalType(20, 0)) * F.lit(Decimal("0.0001"))).cast(T.DecimalType(38, 4)))


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of a non-negative integer by a positive one."""
    whole = (a - F.pmod(a, b)).cast(T.DecimalType(38, 0))
    return (whole / b.cast(T.DecimalType(38, 0))).cast("long")


def percent_tenths_half_up(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` for counts, rounded half up to one decimal place, as decimal(4,1)."""
    part = part.cast("long")
    whole = whole.cast("long")
    tenths = int_div(F.lit(2000) * part + whole, F.lit(2) * whole)
    scaled = tenths.cast(T.DecimalType(20, 0)) / F.lit(10).cast(T.DecimalType(20, 0))
    return F.when(whole > 0, scaled.cast(T.DecimalType(4, 1)))


def plain(col: Column) -> Column:
    """Text form of a value: integers plain, decimals in plain notation at full scale, dates ISO."""
    return col.cast("string")
