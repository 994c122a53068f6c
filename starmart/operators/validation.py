"""Contract rules as DataFrame operators.

Spark's Parquet tables accept NULLs in required columns, over-long text and out-of-range
decimals, so each declared constraint becomes a predicate. The ``*_violations`` operators
list offending cells in one narrow pass over the rows (no shuffle until the final
``distinct``, which only sees the few violating cells). ``first_failing_rule`` tags a row
with the first staging rule it breaks, for quarantines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart.functions.text import exceeds_length, trimmed_length


def _any(preds: Sequence[Column]) -> Column:
    out = F.lit(False)
    for p in preds:
        out = out | F.coalesce(p, F.lit(False))
    return out


def null_in(required: Sequence[str]) -> Column:
    """True when any required column is NULL."""
    return _any([F.col(c).isNull() for c in required])


def too_long_in(limits: Mapping[str, int]) -> Column:
    """True when any text column exceeds its declared length (trailing spaces ignored)."""
    return _any([exceeds_length(F.col(c), n) for c, n in limits.items()])


def out_of_range_in(bounds: Mapping[str, Decimal]) -> Column:
    """True when any decimal column's absolute value reaches its bound."""
    return _any([F.abs(F.col(c)) >= F.lit(b) for c, b in bounds.items()])


def first_failing_rule(required: Sequence[str] = C.ORDER_REQUIRED,
                       limits: Mapping[str, int] = C.ORDER_TEXT_LIMITS,
                       bounds: Mapping[str, Decimal] = C.ORDER_MONEY_BOUNDS) -> Column:
    """The first staging rule a row breaks, in the order not_null, text_length, numeric_range."""
    return (F.when(null_in(required), F.lit("not_null"))
            .when(too_long_in(limits), F.lit("text_length"))
            .when(out_of_range_in(bounds), F.lit("numeric_range")))


def _explode_cells(df: DataFrame, id_col: str, cells: list[Column]) -> DataFrame:
    """One row per non-NULL struct in ``cells``, next to the row id, without repeats."""
    arr = F.filter(F.array(*cells), lambda x: x.isNotNull())
    return (df.select(F.col(id_col), F.explode(arr).alias("_cell"))
            .select(id_col, "_cell.*")
            .distinct())


def not_null_violations(df: DataFrame, required: Sequence[str] = C.ORDER_REQUIRED,
                        id_col: str = "row_id") -> DataFrame:
    """``(row_id, column_name)`` for every required column left NULL."""
    cells = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"))) for c in required]
    return _explode_cells(df.where(null_in(required)), id_col, cells)


def text_length_violations(df: DataFrame, limits: Mapping[str, int] = C.DECLARED_TEXT_LIMITS,
                           id_col: str = "row_id") -> DataFrame:
    """``(row_id, column_name, value_length, max_length)`` for text longer than declared."""
    cells = [
        F.when(exceeds_length(F.col(c), n),
               F.struct(F.lit(c).alias("column_name"),
                        trimmed_length(F.col(c)).cast("int").alias("value_length"),
                        F.lit(n).cast("int").alias("max_length")))
        for c, n in limits.items()
    ]
    return _explode_cells(df.where(too_long_in(limits)), id_col, cells)


def numeric_range_violations(df: DataFrame, bounds: Mapping[str, Decimal] = C.ORDER_MONEY_BOUNDS,
                             id_col: str = "row_id") -> DataFrame:
    """``(row_id, column_name, value)`` for money that does not fit its staging type.

    ``value`` is the delivered decimal in plain notation at its delivered scale.
    """
    cells = [
        F.when(F.abs(F.col(c)) >= F.lit(b),
               F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
        for c, b in bounds.items()
    ]
    return _explode_cells(df.where(out_of_range_in(bounds)), id_col, cells)


def value_rule_predicates() -> dict[str, Column]:
    """Allowed-value rules; each is TRUE, FALSE or unknown (NULL), and only FALSE breaks it."""
    return {
        "ship_after_order": F.col("ship_date") >= F.col("order_date"),
        "discount_in_range": F.col("discount").between(F.lit(0), F.lit(1)),
        "quantity_positive": F.col("quantity") > 0,
    }


def value_rule_violations(df: DataFrame, rules: Mapping[str, Column] | None = None,
                          id_col: str = "row_id") -> DataFrame:
    """``(row_id, rule)`` for every rule a row breaks. A rule that evaluates to NULL passes."""
    rules = dict(rules or value_rule_predicates())
    broken = [F.when(~pred, F.struct(F.lit(name).alias("rule"))) for name, pred in rules.items()]
    return _explode_cells(df.where(_any([~p for p in rules.values()])), id_col, broken)


# Reference SQL (DuckDB) for the rule checks on delivered ``order_lines``.
CHECK_NOT_NULL_SQL = "SELECT DISTINCT row_id, column_name FROM (\n" + "\nUNION ALL ".join(
    f"SELECT row_id, '{c}' AS column_name FROM order_lines WHERE {c} IS NULL"
    for c in C.ORDER_REQUIRED) + ")"

CHECK_TEXT_LENGTH_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(
    f"SELECT row_id, '{c}' AS column_name, CAST(length(rtrim({c}, ' ')) AS INTEGER) AS value_length, "
    f"CAST({n} AS INTEGER) AS max_length FROM order_lines WHERE length(rtrim({c}, ' ')) > {n}"
    for c, n in C.DECLARED_TEXT_LIMITS.items()) + ")"

CHECK_NUMERIC_RANGE_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(
    f"SELECT row_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM order_lines "
    f"WHERE abs({c}) >= {b}" for c, b in C.ORDER_MONEY_BOUNDS.items()) + ")"

CHECK_VALUE_RULES_SQL = """SELECT DISTINCT * FROM (
SELECT row_id, 'ship_after_order' AS rule FROM order_lines WHERE NOT (ship_date >= order_date)
UNION ALL SELECT row_id, 'discount_in_range' FROM order_lines WHERE NOT (discount BETWEEN 0 AND 1)
UNION ALL SELECT row_id, 'quantity_positive' FROM order_lines WHERE NOT (quantity > 0))"""
