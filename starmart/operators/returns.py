"""Return notices matched to the sales fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.fact import FACT_SALES_SQL
from starmart.operators.staging import STAGE_RETURNS_SQL


def plain_order_id(order_id: Column) -> Column:
    """An order id in lower case without white space at its ends, as damaged ids are compared."""
    return F.lower(F.regexp_replace(order_id, r"(?U)^\s+|\s+$", ""))


def match_returns(fact: DataFrame, notices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fact lines of returned orders with their number of ``notices``, and notices that name no order.

    An order is returned as a whole once a notice with ``returned`` true names it; a notice with
    false changes nothing. Notices are counted per order before they meet the fact, so that a
    repeated notice never repeats a line.
    """
    named = notices.withColumn("_order", plain_order_id(F.col("order_id")))
    counts = named.where("returned").groupBy("_order").agg(F.count("*").alias("notices"))
    returned = (fact.withColumn("_order", plain_order_id(F.col("order_id"))).join(counts, "_order")
                .select(*fact.columns, "notices"))
    orders = fact.select(plain_order_id(F.col("order_id")).alias("_order"))
    return returned, named.join(orders, "_order", "left_anti").select(*notices.columns)


# Reference SQL (DuckDB): fact lines of returned orders.
LOAD_RETURNS_SQL = f"""WITH fact AS ({FACT_SALES_SQL}), notices AS ({STAGE_RETURNS_SQL}),
counts AS (SELECT lower(regexp_replace(order_id, '^\\s+|\\s+$', '', 'g')) AS id, count(*) AS notices
           FROM notices WHERE returned GROUP BY id)
SELECT fact.*, notices FROM fact JOIN counts ON lower(regexp_replace(order_id, '^\\s+|\\s+$', '', 'g')) = id"""
