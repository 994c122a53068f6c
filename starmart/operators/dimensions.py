"""Dimension builders over the clean order lines.

Every builder reduces the lines with a grouped aggregate or ``distinct`` (partial
aggregation before the shuffle, so hot members collapse map-side). The star load numbers
them with :func:`starmart.operators.keys.assign_keys`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart.functions.dates import date_key, english_day_name, is_leap_year
from starmart.operators.cleanse import CLEAN_LINES_SQL


def shipping_members(clean: DataFrame) -> DataFrame:
    """Distinct shipping modes, compared exactly."""
    return clean.select(F.col("ship_mode").alias("shipping_mode")).distinct()


def customer_members(clean: DataFrame, with_segment: bool = False) -> DataFrame:
    """One row per ``customer_id`` with the name (and segment) of its highest-``row_id`` line."""
    attrs = ["customer_name"] + (["segment"] if with_segment else [])
    latest = F.max_by(F.struct(*attrs), "row_id").alias("_latest")
    return (clean.groupBy("customer_id").agg(latest)
            .select("customer_id", *[F.col(f"_latest.{a}").alias(a) for a in attrs]))


def geo_members(clean: DataFrame) -> DataFrame:
    """Distinct delivery locations; a NULL postal code is a value of its own."""
    return clean.select(*C.GEO_KEY).distinct()


def product_members(clean: DataFrame) -> DataFrame:
    """Distinct product, name, category, subcategory and customer segment combinations."""
    return clean.select("product_id", "product_name", "category",
                        F.col("subcategory").alias("sub_category"), "segment").distinct()


# How each keyed dimension finds its members, which columns tell them apart, and its key.
KEYED = {
    "shipping_dim": (shipping_members, C.SHIPPING_KEY, "ship_id"),
    "customer_dim": (customer_members, C.CUSTOMER_KEY, "cust_id"),
    "geo_dim": (geo_members, C.GEO_KEY, "geo_id"),
    "product_dim": (product_members, C.PRODUCT_KEY, "prod_id"),
}


def build_calendar_dim(clean: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest order or shipping date, no gaps.

    The bounds come from one global aggregate; the day rows are generated from them, so the
    table grows with the date span, not with the number of lines.
    """
    bounds = clean.agg(
        F.least(F.min("order_date"), F.min("ship_date")).alias("_lo"),
        F.greatest(F.max("order_date"), F.max("ship_date")).alias("_hi"))
    days = bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 day"))).alias("date"))
    d = F.col("date")
    return days.select(
        date_key(d).alias("dateid"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week"),
        d,
        english_day_name(d).alias("week_day"),
        is_leap_year(F.year(d)).alias("leap"),
    )


# Reference SQL (DuckDB): dimensions over the clean lines, keyed in natural-key order.
DIM_SHIPPING_SQL = CLEAN_LINES_SQL + """
SELECT row_number() OVER (ORDER BY shipping_mode) AS ship_id, shipping_mode
FROM (SELECT DISTINCT ship_mode AS shipping_mode FROM clean)"""

DIM_CUSTOMER_SQL = CLEAN_LINES_SQL + """
SELECT row_number() OVER (ORDER BY customer_id) AS cust_id, customer_id,
       arg_max(customer_name, row_id) AS customer_name
FROM clean GROUP BY customer_id"""

DIM_CUSTOMER_SEGMENT_SQL = CLEAN_LINES_SQL + """
SELECT row_number() OVER (ORDER BY customer_id) AS cust_id, customer_id,
       arg_max(customer_name, row_id) AS customer_name, arg_max(segment, row_id) AS segment
FROM clean GROUP BY customer_id"""

SURROGATE_KEYS_SQL = CLEAN_LINES_SQL + """
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS cust_id
FROM (SELECT DISTINCT customer_id FROM clean)"""

DIM_GEO_SQL = CLEAN_LINES_SQL + """
SELECT row_number() OVER (ORDER BY country, city, state, postal_code NULLS FIRST) AS geo_id,
       country, city, state, postal_code
FROM (SELECT DISTINCT country, city, state, postal_code FROM clean)"""

DIM_PRODUCT_SQL = CLEAN_LINES_SQL + """
SELECT row_number() OVER (ORDER BY product_id, product_name, category, sub_category, segment)
       AS prod_id, product_id, product_name, category, sub_category, segment
FROM (SELECT DISTINCT product_id, product_name, category, subcategory AS sub_category, segment
      FROM clean)"""

DIM_CALENDAR_SQL = CLEAN_LINES_SQL + """,
bounds AS (SELECT least(min(order_date), min(ship_date)) AS lo,
                  greatest(max(order_date), max(ship_date)) AS hi FROM clean),
days AS (SELECT CAST(d AS DATE) AS date
         FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(d))
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS dateid,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, CAST(weekofyear(date) AS INTEGER) AS week, date,
       dayname(date) AS week_day,
       (year(date) % 4 = 0 AND year(date) % 100 <> 0) OR year(date) % 400 = 0 AS leap
FROM days"""
