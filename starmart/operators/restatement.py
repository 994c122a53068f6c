"""How late lines change the sales reported for a month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart.functions.dates import utc_month
from starmart.functions.decimals import exact_sum
from starmart.operators.cleanse import CLEAN_LINES_SQL


def sales_restatement(clean: DataFrame) -> DataFrame:
    """Orders, sales and profit of each month of ordering, as known at the end of that month and each later one.

    Lines are reduced to one row per month of ordering and month of loading. An order counts from the
    month in which the first of its lines was loaded. The running totals then see a few rows
    per pair of months, however many lines there are.
    """
    ordered = F.trunc("order_date", "month")
    # A line loaded before the month it is ordered in is known from that month on.
    known = F.greatest(ordered, F.coalesce(utc_month(F.col("loaded_at")), ordered))
    lines = clean.select(ordered.alias("order_month"), known.alias("reported_month"), "order_id", "sales", "profit")
    money = lines.groupBy("order_month", "reported_month").agg(
        exact_sum("sales", 4).alias("sales"), exact_sum("profit", C.MEAN_SCALE).alias("profit"), F.lit(0).alias("orders"))
    orders = (lines.groupBy("order_month", "order_id").agg(F.min("reported_month").alias("reported_month"))
              .groupBy("order_month", "reported_month")
              .agg(F.lit(0).alias("sales"), F.lit(0).alias("profit"), F.count("*").alias("orders")))
    last = F.lit(lines.agg(F.max("reported_month")).first()[0]).cast("date")
    later = F.explode(F.sequence("order_month", last, F.expr("interval 1 month")))
    grid = lines.select("order_month").distinct().select(
        "order_month", later.alias("reported_month"), F.lit(0).alias("sales"), F.lit(0).alias("profit"), F.lit(0).alias("orders"))
    monthly = money.unionByName(orders).unionByName(grid).groupBy("order_month", "reported_month").agg(
        F.sum("orders").alias("orders"), exact_sum("sales", 4).alias("sales"), exact_sum("profit", C.MEAN_SCALE).alias("profit"))
    month = Window.partitionBy("order_month").orderBy("reported_month")
    so_far = month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = monthly.select(
        "order_month", "reported_month", F.sum("orders").over(so_far).cast("long").alias("order_count"),
        F.sum("sales").over(so_far).cast(C.SALES_TOTAL_TYPE).alias("total_sales"),
        F.sum("profit").over(so_far).cast(C.PROFIT_TOTAL_TYPE).alias("total_profit"))
    change = F.col("total_sales") - F.lag("total_sales").over(month)
    return totals.withColumn("sales_change", change.cast(C.SALES_TOTAL_TYPE))


# Reference SQL (DuckDB): every pair of months counted anew from the clean lines.
SALES_RESTATEMENT_SQL = CLEAN_LINES_SQL + """,
lines AS (SELECT *, date_trunc('month', order_date)::DATE AS order_month, date_trunc('month', loaded_at)::DATE AS load_month
          FROM clean),
span AS (SELECT greatest(max(order_month), max(load_month)) AS last FROM lines),
grid AS (SELECT order_month, unnest(generate_series(order_month, last, INTERVAL 1 MONTH))::DATE AS reported_month
         FROM (SELECT DISTINCT order_month FROM lines), span),
totals AS (SELECT g.order_month, g.reported_month, count(DISTINCT order_id) AS order_count,
                  CAST(coalesce(sum(sales), 0) AS DECIMAL(38,4)) AS total_sales,
                  CAST(coalesce(sum(profit), 0) AS DECIMAL(38,16)) AS total_profit
           FROM grid g LEFT JOIN lines l ON l.order_month = g.order_month AND l.load_month <= g.reported_month
           GROUP BY ALL)
SELECT *, CAST(total_sales - lag(total_sales) OVER (PARTITION BY order_month ORDER BY reported_month)
               AS DECIMAL(38,4)) AS sales_change
FROM totals"""
