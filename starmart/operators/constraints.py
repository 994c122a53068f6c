"""Key constraints of the star, checked as jobs before a build is published.

Each check reads only the key columns it needs (Parquet column pruning), and every
dimension-side input is reduced to distinct keys before a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart.functions.text import joined
from starmart.operators.cleanse import CLEAN_LINES_SQL

# Fact key column and dimension for each foreign key, in report order.
FOREIGN_KEYS = [("customer_dim", "cust_id"), ("product_dim", "prod_id"),
                ("shipping_dim", "ship_id"), ("geo_dim", "geo_id")]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeated_keys(df: DataFrame, key: str = "row_id") -> DataFrame:
    """``(key, occurrences)`` for every key value carried by more than one row; NULLs group."""
    return (df.groupBy(key).agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_unique(star) -> DataFrame:
    """Business keys held by two or more dimension rows; a key with a NULL part never conflicts."""
    specs = [("shipping_dim", star.shipping_dim, C.SHIPPING_KEY),
             ("customer_dim", star.customer_dim, C.CUSTOMER_KEY),
             ("geo_dim", star.geo_dim, C.GEO_KEY)]
    frames = []
    for name, dim, key in specs:
        frames.append(
            dim.dropna(subset=key).groupBy(*key).agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(name).alias("table_name"),
                    joined([F.col(k) for k in key], "|").alias("key_value"), "occurrences"))
    return _union(frames)


def _missing(star, count_null_keys: bool, label: str, measure: str) -> DataFrame:
    frames = []
    for dim_name, key in FOREIGN_KEYS:
        keys = star.sales_fact.select(key)
        if not count_null_keys:
            keys = keys.where(F.col(key).isNotNull())
        members = getattr(star, dim_name).select(key).distinct()
        frames.append(keys.join(members, key, "left_anti")
                      .agg(F.count("*").alias(measure))
                      .select(F.lit(dim_name).alias(label), measure))
    return _union(frames)


def check_foreign_key(star) -> DataFrame:
    """Four rows: fact rows whose non-NULL key for each dimension matches no member."""
    return _missing(star, False, "dimension", "missing_rows")


def orphans(star) -> DataFrame:
    """Four rows: fact rows whose key for each dimension matches no member; NULL keys count."""
    return _missing(star, True, "dimension", "orphaned_records")


def check_calendar_coverage(star) -> DataFrame:
    """Distinct ``(date_key, role)`` of the fact that the calendar does not cover."""
    keys = (star.sales_fact.select(F.col("order_date_id").alias("date_key"), F.lit("order").alias("role"))
            .unionByName(star.sales_fact.select(F.col("ship_date_id").alias("date_key"),
                                                F.lit("ship").alias("role")))
            .distinct())
    days = star.calendar_dim.select(F.col("dateid").alias("date_key"))
    return keys.join(days, "date_key", "left_anti").select("date_key", "role")


# Reference SQL (DuckDB) for the checks on delivered lines.
CHECK_PRIMARY_KEY_SQL = """SELECT row_id, count(*) AS occurrences FROM order_lines
GROUP BY row_id HAVING count(*) > 1"""

CHECK_UNIQUE_SQL = CLEAN_LINES_SQL + """
SELECT 'shipping_dim' AS table_name, ship_mode AS key_value, count(*) AS occurrences
FROM (SELECT DISTINCT ship_mode FROM clean) GROUP BY ship_mode HAVING count(*) > 1
UNION ALL
SELECT 'customer_dim', customer_id, count(*)
FROM (SELECT DISTINCT customer_id FROM clean) GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'geo_dim', concat_ws('|', country, city, state, postal_code), count(*)
FROM (SELECT DISTINCT country, city, state, postal_code FROM clean)
WHERE postal_code IS NOT NULL GROUP BY country, city, state, postal_code HAVING count(*) > 1"""

_MEMBERS_MISSING = """
SELECT '{dim}' AS dimension, CAST(count(*) AS BIGINT) AS {measure} FROM clean l
WHERE NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT {cols} FROM clean) m WHERE {match})"""


def _missing_sql(measure: str) -> str:
    specs = [("customer_dim", ["customer_id"]),
             ("product_dim", ["product_id", "product_name", "category", "subcategory", "segment"]),
             ("shipping_dim", ["ship_mode"]),
             ("geo_dim", ["country", "city", "state", "postal_code"])]
    parts = [_MEMBERS_MISSING.format(dim=d, measure=measure, cols=", ".join(cols),
                                     match=" AND ".join(f"m.{c} IS NOT DISTINCT FROM l.{c}" for c in cols))
             for d, cols in specs]
    return CLEAN_LINES_SQL + "\nUNION ALL".join(parts)


CHECK_FOREIGN_KEY_SQL = _missing_sql("missing_rows")
ORPHANS_SQL = _missing_sql("orphaned_records")

CHECK_CALENDAR_COVERAGE_SQL = CLEAN_LINES_SQL + """,
bounds AS (SELECT least(min(order_date), min(ship_date)) AS lo,
                  greatest(max(order_date), max(ship_date)) AS hi FROM clean),
keys AS (SELECT DISTINCT order_date AS d, 'order' AS role FROM clean
         UNION SELECT DISTINCT ship_date, 'ship' FROM clean)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, role FROM keys, bounds
WHERE d < lo OR d > hi"""
