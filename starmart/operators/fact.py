"""The sales fact: one row per clean line with surrogate keys and ``yyyymmdd`` date keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart.functions.dates import date_key
from starmart.operators.cleanse import CLEAN_LINES_SQL
from starmart.operators.joins import lookup, sent_if_few

FACT_KEYS = ["cust_id", "prod_id", "ship_id", "geo_id"]


def resolve_keys(clean: DataFrame, shipping: DataFrame, geo: DataFrame, customer: DataFrame,
                 product: DataFrame) -> DataFrame:
    """Clean lines with the four dimension keys looked up (NULL when a member is missing).

    The small shipping and geography lookups come first: they are broadcast and need no
    shuffle, nor does the customer lookup up to some millions of customers. The product lookup follows; when
    that dimension is too large to broadcast it is a shuffled join on the natural key.
    """
    j = lookup(clean, shipping, [("ship_mode", "shipping_mode")], ["ship_id"])
    j = lookup(j, geo, [(c, c) for c in C.GEO_KEY], ["geo_id"], null_safe=("postal_code",))
    j = lookup(j, sent_if_few(customer.select("customer_id", "cust_id")), [("customer_id", "customer_id")], ["cust_id"])
    j = lookup(j, product,
               [("product_id", "product_id"), ("product_name", "product_name"),
                ("category", "category"), ("subcategory", "sub_category"), ("segment", "segment")],
               ["prod_id"])
    return j


def _all_found() -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in FACT_KEYS])


def fact_rows(resolved: DataFrame) -> DataFrame:
    """Fact rows of the lines whose members were all found.

    ``sales_id`` is the line's ``row_id``: unique among clean lines, stable across reruns,
    and free to compute at any scale.
    """
    return resolved.where(_all_found()).select(
        F.col("row_id").alias("sales_id"),
        "cust_id",
        date_key(F.col("order_date")).alias("order_date_id"),
        date_key(F.col("ship_date")).alias("ship_date_id"),
        "prod_id", "ship_id", "geo_id", "order_id",
        F.col("sales").cast(C.SALES_TYPE).alias("sales"),
        F.col("profit").cast(C.PROFIT_TYPE).alias("profit"),
        "quantity",
        F.col("discount").cast(C.DISCOUNT_TYPE).alias("discount"),
    )


def fact_rejects(resolved: DataFrame) -> DataFrame:
    """Lines that lack a member, with the keys that were not found."""
    missing = F.concat_ws(",", *[F.when(F.col(k).isNull(), F.lit(k)) for k in FACT_KEYS])
    return resolved.where(~_all_found()).select("row_id", F.lit("missing_member").alias("reason"),
                                                missing.alias("missing_keys"))


# Reference SQL (DuckDB): the fact as clean lines joined to the dimensions' natural keys.
FACT_SALES_SQL = CLEAN_LINES_SQL + """,
ship AS (SELECT row_number() OVER (ORDER BY ship_mode) AS ship_id, ship_mode
         FROM (SELECT DISTINCT ship_mode FROM clean)),
cust AS (SELECT row_number() OVER (ORDER BY customer_id) AS cust_id, customer_id
         FROM (SELECT DISTINCT customer_id FROM clean)),
geo AS (SELECT row_number() OVER (ORDER BY country, city, state, postal_code NULLS FIRST) AS geo_id,
               country, city, state, postal_code
        FROM (SELECT DISTINCT country, city, state, postal_code FROM clean)),
prod AS (SELECT row_number() OVER (ORDER BY product_id, product_name, category, subcategory, segment)
                AS prod_id, product_id, product_name, category, subcategory, segment
         FROM (SELECT DISTINCT product_id, product_name, category, subcategory, segment FROM clean))
SELECT l.row_id AS sales_id, cust.cust_id,
       CAST(strftime(l.order_date, '%Y%m%d') AS INTEGER) AS order_date_id,
       CAST(strftime(l.ship_date, '%Y%m%d') AS INTEGER) AS ship_date_id,
       prod.prod_id, ship.ship_id, geo.geo_id, l.order_id, l.sales, l.profit, l.quantity, l.discount
FROM clean l
JOIN ship USING (ship_mode)
JOIN cust USING (customer_id)
JOIN geo ON l.country = geo.country AND l.city = geo.city AND l.state = geo.state
        AND l.postal_code IS NOT DISTINCT FROM geo.postal_code
JOIN prod ON l.product_id = prod.product_id AND l.product_name = prod.product_name
         AND l.category = prod.category AND l.subcategory = prod.subcategory
         AND l.segment = prod.segment"""

FACT_CLUSTERED_LOOKUP_SQL = ("SELECT * FROM (" + FACT_SALES_SQL
                             + ") WHERE order_date_id BETWEEN 20230101 AND 20230331")
