"""Customer scores by recency, frequency and value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart.functions.decimals import exact_sum
from starmart.operators.cleanse import CLEAN_LINES_SQL
from starmart.operators.keys import assign_keys
from starmart.plans.star import Star
from starmart.sources.storage import stored

GRADES = 5


def _grade(customers: DataFrame, measure: str, better: str = "customer_id") -> Column:
    """The score 1 to ``GRADES`` of ``measure``, of which more is better.

    A score is one more than the number of fifths of all customers that are strictly worse. At
    least m customers are worse exactly if the m-th worst value is. These few values are looked up
    by their place in an order that is spread over all tasks.
    """
    placed = assign_keys(customers.select(measure, better), [measure, better], "place")
    steps = [-(-placed.rows * k // GRADES) for k in range(1, GRADES)]
    bounds = {r["place"]: r[measure] for r in placed.table.where(F.col("place").isin(steps)).collect()}
    score = F.lit(1)
    for step in steps:
        score = score + F.when(F.col(measure) > F.lit(bounds.get(step)), 1).otherwise(0)
    return score.cast("int")


def customer_scores(star: Star) -> DataFrame:
    """Days since the last order, orders and sales of every customer with lines, each scored 1 to 5.

    Customers equal in a measure share its score. Days count back from the latest order in the fact.
    """
    per_key = star.sales_fact.groupBy("cust_id").agg(
        F.max("order_date_id").alias("_last"), F.count_distinct("order_id").alias("order_count"),
        exact_sum("sales", 4).cast(C.SALES_TOTAL_TYPE).alias("total_sales"))
    customers = stored(per_key.join(star.customer_dim, "cust_id").select(
        "customer_id", "customer_name", F.to_date(F.col("_last").cast("string"), "yyyyMMdd").alias("_last"),
        "order_count", "total_sales"), "customers")
    latest = customers.agg(F.max("_last")).first()[0]
    return customers.select(
        "customer_id", "customer_name", F.datediff(F.lit(latest), "_last").alias("recency_days"), "order_count", "total_sales",
        _grade(customers, "_last").alias("recency_score"), _grade(customers, "order_count").alias("order_score"),
        _grade(customers, "total_sales").alias("sales_score"))


# Reference SQL (DuckDB): a rank is one more than the number of customers that are worse.
CUSTOMER_SCORES_SQL = CLEAN_LINES_SQL + """,
customers AS (
  SELECT customer_id, arg_max(customer_name, row_id) AS customer_name, max(order_date) AS last,
         count(DISTINCT order_id) AS order_count, CAST(sum(sales) AS DECIMAL(38,4)) AS total_sales
  FROM clean GROUP BY customer_id)
SELECT customer_id, customer_name, CAST((SELECT max(last) FROM customers) - last AS INTEGER) AS recency_days,
       order_count, total_sales,
       CAST(1 + 5 * (rank() OVER (ORDER BY last) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS order_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER () AS INTEGER) AS sales_score
FROM customers"""
