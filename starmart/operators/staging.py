"""Staging: type and validate delivered rows, and quarantine the ones that break the contract."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart.functions import sql as S
from starmart.functions.text import cut_trailing_spaces, exceeds_length
from starmart.operators.joins import sent_if_few
from starmart.operators.validation import first_failing_rule, null_in, too_long_in
from starmart.sources.storage import stored


@dataclass
class Staged:
    """Rows accepted into a staging table and the quarantined rest."""

    rows: DataFrame
    quarantine: DataFrame


def one_per_row_id(lines: DataFrame) -> DataFrame:
    """One row per ``row_id``: exact repeats collapse to one copy.

    A grouped ``min`` over the row as a struct: partial aggregation merges copies before
    the shuffle (a row repeated many times collapses map-side), and the choice is
    deterministic even if two different rows ever shared an id.
    """
    rest = [c for c in lines.columns if c != "row_id"]
    return (lines.groupBy("row_id").agg(F.min(F.struct(*rest)).alias("_row"))
            .select("row_id", *[F.col(f"_row.{c}").alias(c) for c in rest]))


def tag_order_rules(lines: DataFrame) -> DataFrame:
    """Add ``_rule``: the first staging rule the line breaks, NULL for a valid line."""
    return lines.withColumn("_rule", first_failing_rule())


def narrow_to_staging(tagged: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Typed staging columns of valid tagged lines: trailing-space cuts and narrow money types."""
    cols = []
    for c in C.ORDER_COLUMNS:
        if c in C.ORDER_TEXT_LIMITS:
            cols.append(cut_trailing_spaces(F.col(c), C.ORDER_TEXT_LIMITS[c]).alias(c))
        elif c in C.ORDER_MONEY_TYPES:
            cols.append(F.col(c).cast(C.ORDER_MONEY_TYPES[c]).alias(c))
        else:
            cols.append(F.col(c))
    return tagged.where(F.col("_rule").isNull()).select(*cols, *(extra or []))


def without_copies(lines: DataFrame) -> DataFrame:
    """One row per ``row_id`` of a table in which rows with equal ids are copies.

    Only ids are shuffled to find the repeated ones. These few are written first and sent to
    every executor; all other rows pass without a shuffle.
    """
    repeated = sent_if_few(stored(lines.groupBy("row_id").agg(F.count("*").alias("_rows")).where("_rows > 1").select("row_id"),
                                  "repeated-ids"))
    return (lines.join(repeated, "row_id", "left_anti")
            .unionByName(one_per_row_id(lines.join(repeated, "row_id", "left_semi"))))


def stage_orders(lines: DataFrame) -> Staged:
    """Load delivered order lines into ``stg.orders``.

    Each line either passes every staging rule and is typed to the staging schema, or goes to
    the quarantine with its first failing rule. Copies of a row count once.
    """
    broken = tag_order_rules(lines).where(F.col("_rule").isNotNull())
    return Staged(narrow_to_staging(tag_order_rules(without_copies(lines)), ["loaded_at"]),
                  broken.groupBy("row_id").agg(F.min("_rule").alias("rule")))


def split_staging(tagged: DataFrame) -> Staged:
    """Staged rows and quarantine of delivered lines tagged by :func:`tag_order_rules`."""
    rows = narrow_to_staging(tagged, ["loaded_at"])
    quarantine = (tagged.where(F.col("_rule").isNotNull())
                  .select("row_id", F.col("_rule").alias("rule")))
    return Staged(rows, quarantine)


def stage_returns(returns: DataFrame) -> Staged:
    """Load return notices into ``stg.returns``; repeats stay, values pass unchanged.

    Every input row lands in exactly one of the two outputs, so the accepted rows plus the
    quarantined rows equal the input rows.
    """
    rule = (F.when(null_in(["order_id", "returned"]), F.lit("not_null"))
            .when(too_long_in(C.RETURNS_TEXT_LIMITS), F.lit("text_length")))
    tagged = returns.withColumn("_rule", rule)
    rows = tagged.where(F.col("_rule").isNull()).select("order_id", "returned")
    quarantine = tagged.where(F.col("_rule").isNotNull()).select(
        "order_id", "returned", F.col("_rule").alias("rule"))
    return Staged(rows, quarantine)


def stage_managers(managers: DataFrame) -> Staged:
    """Load regional managers into ``stg.people``, enforcing the ``person`` key.

    Exact repeats count once. A person listed with two or more regions breaks the key and
    all of that person's rows are quarantined with rule ``primary_key``.
    """
    rule = (F.when(null_in(["person", "region"]), F.lit("not_null"))
            .when(exceeds_length(F.col("person"), C.MANAGERS_TEXT_LIMITS["person"])
                  | exceeds_length(F.col("region"), C.MANAGERS_TEXT_LIMITS["region"]),
                  F.lit("text_length")))
    tagged = managers.distinct().withColumn("_rule", rule)
    valid = tagged.where(F.col("_rule").isNull())
    regions = valid.groupBy("person").agg(F.count("*").alias("_regions"))
    keyed = valid.join(regions, "person").withColumn(
        "_rule", F.when(F.col("_regions") > 1, F.lit("primary_key")))
    rows = keyed.where(F.col("_rule").isNull()).select("person", "region")
    quarantine = (tagged.where(F.col("_rule").isNotNull()).select("person", "region", "_rule")
                  .unionByName(keyed.where(F.col("_rule").isNotNull())
                               .select("person", "region", "_rule"))
                  .withColumnRenamed("_rule", "rule"))
    return Staged(rows, quarantine)


# Reference SQL (DuckDB): the staged lines of stg.orders as common table expressions over
# the delivered ``order_lines``; later reference queries append to this WITH clause.
STAGED_LINES_SQL = f"""WITH delivered AS (SELECT DISTINCT * FROM order_lines),
tagged AS (SELECT *, {S.first_failing_rule()} AS rule FROM delivered),
staged AS (SELECT {S.staging_columns()}, loaded_at FROM tagged WHERE rule IS NULL)"""

STAGE_ORDERS_SQL = STAGED_LINES_SQL + "\nSELECT * FROM staged"

STAGE_RETURNS_SQL = """SELECT order_id, returned FROM order_returns
WHERE order_id IS NOT NULL AND returned IS NOT NULL AND length(rtrim(order_id, ' ')) <= 25"""

STAGE_MANAGERS_SQL = """WITH valid AS (
  SELECT DISTINCT person, region FROM region_managers
  WHERE person IS NOT NULL AND region IS NOT NULL
    AND length(rtrim(person, ' ')) <= 17 AND length(rtrim(region, ' ')) <= 7)
SELECT person, region FROM valid
WHERE person IN (SELECT person FROM valid GROUP BY person HAVING count(*) = 1)"""
