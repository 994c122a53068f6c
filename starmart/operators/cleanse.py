"""Removal of replayed order lines.

A replay is a staged line whose content (every column but ``row_id`` and ``loaded_at``)
equals another staged line's. Of each group of equal lines the lowest ``row_id`` stays.

Lines are compared by the SHA-256 of their content, so that only ids, digests and two measures are
shuffled, once. The ids of the removed lines are then sent to every executor, and the lines that stay
pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart.functions import sql as S
from starmart.operators.joins import sent_if_few
from starmart.operators.staging import STAGED_LINES_SQL
from starmart.sources.storage import stored


@dataclass
class Cleansed:
    """Clean lines and the removed replays with the line that replaced each."""

    clean: DataFrame
    removed: DataFrame


# Columns of a staged line that may be NULL; every other content column is required.
NULLABLE_CONTENT = ("postal_code",)


def _content_match(left: DataFrame, right: DataFrame, cols: list[str]) -> object:
    """Equality on every content column, NULL matching NULL where a column may be NULL."""
    return reduce(lambda a, b: a & b,
                  [left[c].eqNullSafe(right[c]) if c in NULLABLE_CONTENT else left[c] == right[c]
                   for c in cols])


def tag_replays(staged: DataFrame, content: list[str] | None = None) -> DataFrame:
    """Staged lines with ``kept_row_id``: the lowest ``row_id`` of their content group.

    ``kept_row_id`` is NULL for lines whose content occurs once.
    """
    content = list(content or C.LINE_CONTENT)
    groups = (staged.groupBy(*content)
              .agg(F.min("row_id").alias("kept_row_id"), F.count("*").alias("_lines"))
              .where(F.col("_lines") > 1)
              .drop("_lines"))
    g = groups.alias("g")
    s = staged.alias("s")
    joined = s.join(g, _content_match(s, g, content), "left")
    return joined.select("s.*", F.col("g.kept_row_id"))


def content_digest() -> Column:
    """SHA-256 of everything that identifies a replay of a staged line."""
    return F.unhex(F.sha2(F.to_json(F.struct(*C.LINE_CONTENT)), 256))


def removed_replays(staged: DataFrame) -> DataFrame:
    """``row_id, kept_row_id, reason, sales, profit`` of every replayed line."""
    lines = staged.select("row_id", content_digest().alias("_content"), "sales", "profit")
    return split_replays(lines.withColumn("kept_row_id", F.min("row_id").over(Window.partitionBy("_content")))).removed


def without_replays(staged: DataFrame, removed: DataFrame) -> DataFrame:
    """The clean lines: staged lines that are not among the stored removed ones."""
    return staged.join(sent_if_few(removed.select("row_id")), "row_id", "left_anti").select(*staged.columns)


def cleanse_orders(staged: DataFrame) -> Cleansed:
    """Split staged lines into clean lines and removed replays (reason ``replayed_line``)."""
    removed = stored(removed_replays(staged), "removed-lines")
    return Cleansed(without_replays(staged, removed), removed)


def split_replays(tagged: DataFrame) -> Cleansed:
    """Clean lines and removed replays of lines tagged by :func:`tag_replays`."""
    is_kept = F.col("kept_row_id").isNull() | (F.col("row_id") == F.col("kept_row_id"))
    clean = tagged.where(is_kept).drop("kept_row_id")
    removed = tagged.where(~is_kept).select(
        "row_id", "kept_row_id", F.lit("replayed_line").alias("reason"), "sales", "profit")
    return Cleansed(clean, removed)


# Reference SQL (DuckDB): clean lines and removed replays, continuing the staged-lines CTEs.
CLEAN_LINES_SQL = STAGED_LINES_SQL + f""",
content_groups AS (SELECT {S.CONTENT_LIST}, min(row_id) AS kept_row_id, count(*) AS n
                   FROM staged GROUP BY ALL),
clean AS (SELECT s.* FROM staged s JOIN content_groups g ON s.row_id = g.kept_row_id),
removed AS (SELECT s.row_id, g.kept_row_id, s.sales, s.profit FROM staged s
            JOIN content_groups g ON {" AND ".join(f"s.{c} IS NOT DISTINCT FROM g.{c}" for c in C.LINE_CONTENT)}
            WHERE s.row_id <> g.kept_row_id)"""

CLEANSE_ORDERS_SQL = CLEAN_LINES_SQL + "\nSELECT * FROM clean"
