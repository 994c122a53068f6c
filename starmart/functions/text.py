"""Column expressions for text rules: declared lengths, trailing spaces and joined keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed_length(col: Column) -> Column:
    """Length in Unicode code points once trailing spaces are removed (VARCHAR semantics)."""
    return F.length(F.rtrim(col))


def exceeds_length(col: Column, limit: int) -> Column:
    """True when the value is longer than ``limit`` even without its trailing spaces."""
    return trimmed_length(col) > F.lit(limit)


def cut_trailing_spaces(col: Column, limit: int) -> Column:
    """Cut a value to ``limit`` when only its trailing spaces make it too long.

    This mirrors how a ``VARCHAR(n)`` column stores over-long values padded with blanks;
    every other value passes unchanged.
    """
    return F.when(F.length(col) > F.lit(limit), F.substring(col, 1, limit)).otherwise(col)


def joined(cols: list[Column], sep: str) -> Column:
    """Join parts with a separator, skipping NULL parts like SQL ``CONCAT``."""
    return F.concat_ws(sep, *cols)
