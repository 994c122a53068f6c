"""Words and lines of a text as native column expressions.

A word is a maximal run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
# Runs of punctuation and symbols, and what stands between them.
TOKEN = r"[\p{P}\p{S}]+|[^\p{P}\p{S}\x20\x09-\x0D]+"
ARRAY_END = 2**30  # a slice length beyond the end of any array
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Array of the words of a text, in order; empty for NULL or blank text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    none = F.array().cast("array<string>")
    return F.when(F.coalesce(trimmed, F.lit("")) == "", none).otherwise(F.split(trimmed, GAP))


def word_count(text: Column) -> Column:
    """Number of words, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column used inside a higher-order function would otherwise be computed again for
    every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def exploded(df: DataFrame, array: Column, name: str, *keep: str) -> DataFrame:
    """One row per non-NULL element of ``array``.

    A plain ``explode`` adds a filter on the size of its input, which would compute a long
    array expression twice.
    """
    return df.select(*keep, F.explode_outer(array).alias(name)).where(F.col(name).isNotNull())


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; all other characters stay as they are."""
    return F.translate(text, _UPPER, _UPPER.lower())
