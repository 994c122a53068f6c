"""The names of customers over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.cleanse import CLEAN_LINES_SQL


def customer_history(clean: DataFrame) -> DataFrame:
    """``customer_id, valid_from, valid_to, customer_name``: one row per period of a name.

    On each order date a customer has the name of the date's highest ``row_id``, without trailing
    spaces. A period begins where that name differs from the one on the order date before, and
    lasts to the day before the next period; the last one is open. When a line was loaded plays
    no part. Lines are reduced to one row per customer and date first, so that a customer with very many
    lines brings no more rows to the comparison than there are days.
    """
    daily = clean.groupBy("customer_id", "order_date").agg(
        F.max_by(F.rtrim("customer_name"), "row_id").alias("customer_name"))
    dates = Window.partitionBy("customer_id").orderBy("order_date")
    before = F.lag("customer_name").over(dates)
    first = F.row_number().over(dates) == 1
    starts = (daily.withColumn("_starts", first | ~F.col("customer_name").eqNullSafe(before))
              .where("_starts").withColumnRenamed("order_date", "valid_from"))
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return starts.select("customer_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "customer_name")


def with_name_of_the_time(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Order lines with the name that their customer had on the order date."""
    h = history.select(F.col("customer_id").alias("_id"), "valid_from", "valid_to", F.col("customer_name").alias("name_then"))
    within = (F.col("order_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("order_date") <= F.col("valid_to")))
    return lines.join(h, (F.col("customer_id") == F.col("_id")) & within, "left").select(*lines.columns, "name_then")


# Reference SQL (DuckDB): periods of customer names over the clean lines.
CUSTOMER_HISTORY_SQL = CLEAN_LINES_SQL + """,
daily AS (SELECT customer_id, order_date, arg_max(rtrim(customer_name, ' '), row_id) AS customer_name
          FROM clean GROUP BY customer_id, order_date),
marked AS (SELECT *, lag(customer_name) OVER (PARTITION BY customer_id ORDER BY order_date) AS before FROM daily),
starts AS (SELECT * FROM marked WHERE before IS DISTINCT FROM customer_name)
SELECT customer_id, order_date AS valid_from,
       CAST(lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) - INTERVAL 1 DAY AS DATE) AS valid_to,
       customer_name
FROM starts"""
