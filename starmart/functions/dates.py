"""Calendar expressions: ``yyyymmdd`` keys, ISO weeks, day names and leap years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(col: Column) -> Column:
    """A date as the integer ``year * 10000 + month * 100 + day``."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def is_leap_year(year: Column) -> Column:
    """Gregorian leap year."""
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def english_day_name(col: Column) -> Column:
    """``Monday`` to ``Sunday``; Spark formats dates with an English locale."""
    return F.date_format(col, "EEEE")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")
