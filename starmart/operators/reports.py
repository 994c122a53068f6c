"""Reports over the star.

Reports accept any object with the six star tables as attributes: a :class:`Star` read from
storage (Spark sizes its dimensions from the files) or a :class:`StarBuild` (whose
dimensions carry a broadcast hint when their counted size is within the bound).

Reports without a distinct measure aggregate the fact on its surrogate key before looking
up the dimension, so the join sees one row per key instead of one per line; the final
grouping by dimension attributes merges members such as several postal codes of one city.
Reports with distinct order counts look the dimension up first (a broadcast when it is
small) and let Spark's distinct aggregation partially aggregate on (group, order_id) before
its first shuffle, which spreads even a group that holds most of the lines; aggregating on
(key, order_id) beforehand would only add a shuffle of the same size. Money sums are exact
decimals, means are exact and rounded half up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart.functions import sql as S
from starmart.functions.decimals import exact_sum, mean_half_up, ratio_half_up
from starmart.operators.cleanse import CLEAN_LINES_SQL
from starmart.operators.staging import STAGE_MANAGERS_SQL
from starmart.plans.star import Star

CITY = ["city", "state", "country"]
GEOGRAPHY = ["country", "state", "city"]

# Relative standard error of the distinct-order sketches: 2**14 buckets, about 0.8 %,
# which keeps every estimate well inside a 5 % error bound.
SKETCH_LG_K = 14


def _sales_total(col: str = "sales") -> F.Column:
    return exact_sum(col, 4).cast(C.SALES_TOTAL_TYPE)


def _profit_total(col: str = "profit") -> F.Column:
    return exact_sum(col, C.MEAN_SCALE).cast(C.PROFIT_TOTAL_TYPE)


def sales_by_shipping_mode(star: Star) -> DataFrame:
    """Sales and number of lines per shipping mode, highest sales first (ties by mode)."""
    per_key = star.sales_fact.groupBy("ship_id").agg(
        _sales_total().alias("_sales"), F.count("order_id").alias("_lines"))
    dim = star.shipping_dim.select("ship_id", "shipping_mode")
    return (per_key.join(dim, "ship_id")
            .groupBy("shipping_mode")
            .agg(_sales_total("_sales").alias("total_sales"),
                 F.sum("_lines").cast("long").alias("total_orders"))
            .orderBy(F.col("total_sales").desc_nulls_first(), F.col("shipping_mode").asc()))


def profit_by_city(star: Star) -> DataFrame:
    """Mean and total profit and line count for every (city, state, country) with lines."""
    per_key = star.sales_fact.groupBy("geo_id").agg(
        _profit_total().alias("_profit"), F.count("*").alias("_lines"))
    dim = star.geo_dim.select("geo_id", *CITY)
    grouped = (per_key.join(dim, "geo_id").groupBy(*CITY)
               .agg(_profit_total("_profit").alias("total_profit"),
                    F.sum("_lines").cast("long").alias("lines")))
    return grouped.select(
        *CITY,
        mean_half_up(F.col("total_profit"), F.col("lines")).alias("avg_profit"),
        "total_profit", "lines")


def top_cities_by_avg_profit(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` cities with the highest mean line profit; ties by city, state, country."""
    return (profit_by_city(star)
            .orderBy(F.col("avg_profit").desc_nulls_first(), *[F.col(c).asc() for c in CITY])
            .limit(k)
            .select(*CITY, "avg_profit", "total_profit"))


def _orders_report(star: Star, dim: DataFrame, key: str, groups: list[str]) -> DataFrame:
    lines = star.sales_fact.select(key, "order_id", "sales", "profit")
    dim = dim.select(key, *groups)
    grouped = (lines.join(dim, key).groupBy(*groups)
               .agg(F.count_distinct("order_id").alias("order_count"),
                    _sales_total().alias("total_sales"),
                    _profit_total().alias("total_profit"),
                    F.count("*").alias("_lines")))
    return grouped.select(
        *groups, "order_count", "total_sales", "total_profit",
        mean_half_up(F.col("total_profit"), F.col("_lines")).alias("avg_profit_per_order"))


def sales_by_category(star: Star) -> DataFrame:
    """Distinct orders, sales, profit and mean line profit per product category."""
    return _orders_report(star, star.product_dim, "prod_id", ["category"])


def sales_by_geography(star: Star) -> DataFrame:
    """Distinct orders, sales, profit and mean line profit per country, state and city."""
    return _orders_report(star, star.geo_dim, "geo_id", GEOGRAPHY)


def customers_summary(star: Star, customers: DataFrame | None = None) -> DataFrame:
    """Orders, sales and profit per customer and delivery city, keeping idle customers.

    The fact is mapped to cities and aggregated per (customer, city) before it meets the
    customer dimension, so the preserved side of the outer join is the dimension and a
    customer holding many lines adds at most one row per city to it.
    """
    customers = customers if customers is not None else star.customer_dim
    attrs = [c for c in customers.columns if c != "cust_id"]
    lines = star.sales_fact.select("cust_id", "geo_id", "order_id", "sales", "profit")
    geo = star.geo_dim.select("geo_id", *CITY)
    per_city = (lines.join(geo, "geo_id")
                .groupBy("cust_id", *CITY)
                .agg(F.count_distinct("order_id").alias("total_orders"),
                     _sales_total().alias("total_sales"),
                     _profit_total().alias("total_profit")))
    return (customers.join(per_city, "cust_id", "left")
            .select("cust_id", *attrs, *CITY,
                    F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
                    "total_sales", "total_profit"))


def _sketched_orders(per_key: DataFrame, dim: DataFrame, key: str, groups: list[str]) -> DataFrame:
    dim = dim.select(key, *groups)
    return (per_key.join(dim, key).groupBy(*groups)
            .agg(F.hll_union_agg("_sketch").alias("_sketch"))
            .select(*groups, F.hll_sketch_estimate("_sketch").cast("double").alias("approx_orders")))


def approx_orders_by_category(star: Star) -> DataFrame:
    """Estimated distinct orders per category from mergeable HLL sketches."""
    per_key = star.sales_fact.groupBy("prod_id").agg(
        F.hll_sketch_agg("order_id", SKETCH_LG_K).alias("_sketch"))
    return _sketched_orders(per_key, star.product_dim, "prod_id", ["category"])


def approx_orders_by_geography(star: Star) -> DataFrame:
    """Estimated distinct orders per country, state and city."""
    per_key = star.sales_fact.groupBy("geo_id").agg(
        F.hll_sketch_agg("order_id", SKETCH_LG_K).alias("_sketch"))
    return _sketched_orders(per_key, star.geo_dim, "geo_id", GEOGRAPHY)


def approx_orders_per_customer_city(star: Star) -> DataFrame:
    """Estimated distinct orders per customer and delivery city (customers with lines)."""
    per_key = star.sales_fact.groupBy("cust_id", "geo_id").agg(
        F.hll_sketch_agg("order_id", SKETCH_LG_K).alias("_sketch"))
    geo = star.geo_dim.select("geo_id", *CITY)
    per_city = (per_key.join(geo, "geo_id").groupBy("cust_id", *CITY)
                .agg(F.hll_union_agg("_sketch").alias("_sketch")))
    return (per_city.join(star.customer_dim.select("cust_id", "customer_id"), "cust_id")
            .select("customer_id", *CITY,
                    F.hll_sketch_estimate("_sketch").cast("double").alias("approx_orders")))


# Reference SQL (DuckDB). Over a correct star every fact row is a clean line and every key
# resolves to exactly one member, so each report equals a grouping of the clean lines.
_MEAN = S.mean_half_up("sum(profit)", "count(*)")

SALES_BY_SHIPPING_MODE_SQL = CLEAN_LINES_SQL + """
SELECT ship_mode AS shipping_mode, CAST(sum(sales) AS DECIMAL(38,4)) AS total_sales,
       CAST(count(order_id) AS BIGINT) AS total_orders
FROM clean GROUP BY ship_mode ORDER BY total_sales DESC, shipping_mode"""

PROFIT_BY_CITY_SQL = CLEAN_LINES_SQL + f"""
SELECT city, state, country, {_MEAN} AS avg_profit,
       CAST(sum(profit) AS DECIMAL(38,16)) AS total_profit, CAST(count(*) AS BIGINT) AS lines
FROM clean GROUP BY city, state, country"""

TOP_CITIES_BY_AVG_PROFIT_SQL = CLEAN_LINES_SQL + f"""
SELECT city, state, country, {_MEAN} AS avg_profit,
       CAST(sum(profit) AS DECIMAL(38,16)) AS total_profit
FROM clean GROUP BY city, state, country
ORDER BY avg_profit DESC, city, state, country LIMIT 10"""

_ORDERS_MEASURES = f"""CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(sum(sales) AS DECIMAL(38,4)) AS total_sales,
       CAST(sum(profit) AS DECIMAL(38,16)) AS total_profit, {_MEAN} AS avg_profit_per_order"""

SALES_BY_CATEGORY_SQL = CLEAN_LINES_SQL + f"""
SELECT category, {_ORDERS_MEASURES} FROM clean GROUP BY category"""

SALES_BY_GEOGRAPHY_SQL = CLEAN_LINES_SQL + f"""
SELECT country, state, city, {_ORDERS_MEASURES} FROM clean GROUP BY country, state, city"""

_CUSTOMER_CITIES = """,
per_city AS (SELECT customer_id, city, state, country,
                    CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
                    CAST(sum(sales) AS DECIMAL(38,4)) AS total_sales,
                    CAST(sum(profit) AS DECIMAL(38,16)) AS total_profit
             FROM clean GROUP BY customer_id, city, state, country)"""

CUSTOMERS_SUMMARY_SQL = CLEAN_LINES_SQL + """,
customers AS (SELECT row_number() OVER (ORDER BY customer_id) AS cust_id, customer_id,
                     arg_max(customer_name, row_id) AS customer_name
              FROM clean GROUP BY customer_id)""" + _CUSTOMER_CITIES + """
SELECT c.cust_id, c.customer_id, c.customer_name, p.city, p.state, p.country,
       CAST(coalesce(p.total_orders, 0) AS BIGINT) AS total_orders, p.total_sales, p.total_profit
FROM customers c LEFT JOIN per_city p USING (customer_id)"""

CUSTOMERS_SUMMARY_SEGMENT_SQL = CLEAN_LINES_SQL + """,
customers AS (SELECT row_number() OVER (ORDER BY customer_id) AS cust_id, customer_id,
                     arg_max(customer_name, row_id) AS customer_name,
                     arg_max(segment, row_id) AS segment
              FROM clean GROUP BY customer_id)""" + _CUSTOMER_CITIES + """
SELECT c.cust_id, c.customer_id, c.customer_name, c.segment, p.city, p.state, p.country,
       CAST(coalesce(p.total_orders, 0) AS BIGINT) AS total_orders, p.total_sales, p.total_profit
FROM customers c LEFT JOIN per_city p USING (customer_id)"""


def _export_sql() -> str:
    from starmart.sources.storage import csv_lines_sql
    shipping = csv_lines_sql("shipping", SALES_BY_SHIPPING_MODE_SQL,
                             ["shipping_mode", "total_sales", "total_orders"],
                             "total_sales DESC, shipping_mode")
    cities = csv_lines_sql("cities", TOP_CITIES_BY_AVG_PROFIT_SQL,
                           ["city", "state", "country", "avg_profit", "total_profit"],
                           "avg_profit DESC, city, state, country")
    return shipping + "\nUNION ALL " + cities


EXPORT_REPORT_CSV_SQL = _export_sql()


def returned_sales_by_category(star: Star, returns: DataFrame) -> DataFrame:
    """Orders, sales and returned share per product category.

    A line is returned when its order has at least one staged return notice with
    ``returned`` true, matched on the exact order id. The returned orders are reduced to
    distinct ids before they meet the fact (a shuffled join on ``order_id``, broadcast by
    adaptive execution when small), and the category lookup follows.
    """
    returned = returns.where(F.col("returned")).select("order_id").distinct().withColumn(
        "_returned", F.lit(True))
    lines = (star.sales_fact.select("prod_id", "order_id", "sales")
             .join(returned, "order_id", "left")
             .join(star.product_dim.select("prod_id", "category"), "prod_id"))
    is_returned = F.coalesce(F.col("_returned"), F.lit(False))
    return lines.groupBy("category").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct(F.when(is_returned, F.col("order_id"))).alias("returned_orders"),
        _sales_total().alias("total_sales"),
        exact_sum(F.when(is_returned, F.col("sales")), 4).cast(C.SALES_TOTAL_TYPE).alias("returned_sales"))


RETURNED_SALES_BY_CATEGORY_SQL = CLEAN_LINES_SQL + """,
returned AS (SELECT DISTINCT order_id FROM order_returns
             WHERE order_id IS NOT NULL AND returned AND length(rtrim(order_id, ' ')) <= 25)
SELECT c.category, CAST(count(DISTINCT c.order_id) AS BIGINT) AS order_count,
       CAST(count(DISTINCT CASE WHEN r.order_id IS NOT NULL THEN c.order_id END) AS BIGINT) AS returned_orders,
       CAST(sum(c.sales) AS DECIMAL(38,4)) AS total_sales,
       CAST(sum(CASE WHEN r.order_id IS NOT NULL THEN c.sales END) AS DECIMAL(38,4)) AS returned_sales
FROM clean c LEFT JOIN returned r ON c.order_id = r.order_id
GROUP BY c.category"""


def sales_by_manager(clean: DataFrame, managers: DataFrame) -> DataFrame:
    """Orders, sales, profit and mean line profit of every regional manager's region.

    The star has no sales regions, so this reads the clean lines. They are reduced to one row
    per region before they meet the managers. Managers without sales have no orders and NULL
    totals; a region without manager has a NULL person; managers of one region each show all of it.
    """
    regions = clean.groupBy("region").agg(
        F.count_distinct("order_id").alias("order_count"), _sales_total().alias("total_sales"),
        _profit_total().alias("total_profit"), F.count("*").alias("_lines"))
    return managers.select("person", "region").join(regions, "region", "full").select(
        "person", "region", F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        "total_sales", "total_profit",
        mean_half_up(F.col("total_profit"), F.col("_lines")).alias("avg_profit_per_order"))


SALES_BY_MANAGER_SQL = CLEAN_LINES_SQL + f""",
managers AS ({STAGE_MANAGERS_SQL}),
regions AS (SELECT region, {_ORDERS_MEASURES} FROM clean GROUP BY region)
SELECT m.person, coalesce(m.region, r.region) AS region, coalesce(r.order_count, 0) AS order_count,
       r.total_sales, r.total_profit, r.avg_profit_per_order
FROM managers m FULL JOIN regions r ON m.region = r.region"""


def sales_by_month(star: Star) -> DataFrame:
    """Orders, sales and profit per calendar month, and sales growth over the year before.

    Every month from the first order to the last has a row, so the same month of the year
    before is always twelve rows earlier. The window that looks there sees one row per month.
    """
    # Months are counted through: year * 12 + month - 1.
    month = F.floor(F.col("order_date_id") / 10000) * 12 + F.floor(F.col("order_date_id") / 100) % 100 - 1
    totals = star.sales_fact.groupBy(month.cast("int").alias("_month")).agg(
        F.count_distinct("order_id").alias("order_count"), _sales_total().alias("total_sales"),
        _profit_total().alias("total_profit"))
    span = star.sales_fact.agg(F.min(month).cast("int").alias("first"), F.max(month).cast("int").alias("last"))
    months = span.select(F.explode(F.sequence("first", "last")).alias("_month"))
    filled = months.join(totals, "_month", "left").select(
        F.floor(F.col("_month") / 12).cast("int").alias("year"), (F.col("_month") % 12 + 1).alias("month"),
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        F.coalesce("total_sales", F.lit(0).cast(C.SALES_TOTAL_TYPE)).alias("total_sales"),
        F.coalesce("total_profit", F.lit(0).cast(C.PROFIT_TOTAL_TYPE)).alias("total_profit"))
    compared = filled.withColumn("sales_year_ago", F.lag("total_sales", 12).over(Window.orderBy("year", "month")))
    now, before = (F.col(c).cast("decimal(28,4)") for c in ("total_sales", "sales_year_ago"))
    growth = ratio_half_up((now - before).cast("decimal(28,4)") * F.lit(100).cast("decimal(3,0)"), before)
    return compared.withColumn("growth_pct", growth).orderBy("year", "month")


SALES_BY_MONTH_SQL = CLEAN_LINES_SQL + """,
totals AS (SELECT date_trunc('month', order_date)::DATE AS m, count(DISTINCT order_id) AS n,
                  sum(sales) AS sales, sum(profit) AS profit FROM clean GROUP BY ALL),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM totals),
filled AS (SELECT m, coalesce(n, 0) AS n, coalesce(sales, 0)::DECIMAL(38,4) AS sales,
                  coalesce(profit, 0)::DECIMAL(38,16) AS profit FROM months LEFT JOIN totals USING (m)),
compared AS (SELECT a.*, b.sales AS ago, replace((a.sales - b.sales)::VARCHAR, '.', '')::HUGEINT AS more,
                    replace(b.sales::VARCHAR, '.', '')::HUGEINT AS base
             FROM filled a LEFT JOIN filled b ON b.m = (a.m - INTERVAL 1 YEAR)::DATE)
SELECT year(m)::INTEGER AS year, month(m)::INTEGER AS month, n::BIGINT AS order_count, sales AS total_sales,
       profit AS total_profit, ago AS sales_year_ago,
       (CASE WHEN base <> 0 THEN (sign(more) * ((2000000 * abs(more) + base) // (2 * base)))::DECIMAL(30,0) * 0.0001
        END)::DECIMAL(38,4) AS growth_pct
FROM compared ORDER BY year, month"""


def delivery_times(star: Star) -> DataFrame:
    """Days from order to shipping per shipping mode: mean, median, 95th percentile, maximum.

    Lines shipped before their order are counted as early and left out of the other figures.
    The fact is reduced to a count per mode and number of days first; exact percentiles are
    read off the running totals of those few counts.
    """
    ordered, shipped = (F.to_date(F.col(c).cast("string"), "yyyyMMdd") for c in ("order_date_id", "ship_date_id"))
    counts = (star.sales_fact.groupBy("ship_id", F.datediff(shipped, ordered).alias("days")).agg(F.count("*").alias("n"))
              .join(star.shipping_dim.select("ship_id", "shipping_mode"), "ship_id")
              .groupBy("shipping_mode", "days").agg(F.sum("n").alias("n")))
    on_time = F.when(F.col("days") >= 0, F.col("n")).otherwise(0)
    mode = Window.partitionBy("shipping_mode")
    running = counts.select(
        "*", F.sum(on_time).over(mode.orderBy("days")).alias("_up_to"), F.sum(on_time).over(mode).alias("_all"))
    valid = F.col("days") >= 0

    def percentile(p: int) -> F.Column:
        return F.min(F.when(valid & (100 * F.col("_up_to") >= p * F.col("_all")), F.col("days")))

    total_days = F.sum(F.when(valid, F.col("days") * F.col("n")))
    return running.groupBy("shipping_mode").agg(
        F.sum("n").alias("lines"), F.sum(F.when(valid, 0).otherwise(F.col("n"))).alias("early_lines"),
        ratio_half_up(total_days, F.max("_all")).alias("mean_days"),
        percentile(50).alias("median_days"), percentile(95).alias("p95_days"),
        F.max(F.when(valid, F.col("days"))).alias("max_days"))


DELIVERY_TIMES_SQL = CLEAN_LINES_SQL + f""",
times AS (SELECT ship_mode, date_diff('day', order_date, ship_date) AS days FROM clean),
modes AS (SELECT ship_mode, count(*) AS lines, count(*) FILTER (days < 0) AS early, count(*) FILTER (days >= 0) AS n,
                 sum(days) FILTER (days >= 0) AS total, list_sort(list(days) FILTER (days >= 0)) AS sorted
          FROM times GROUP BY ship_mode)
SELECT ship_mode AS shipping_mode, lines, early AS early_lines, {S.mean_half_up("total", "n", 4)} AS mean_days,
       sorted[(n + 1) // 2]::INTEGER AS median_days, sorted[(95 * n + 99) // 100]::INTEGER AS p95_days,
       sorted[n]::INTEGER AS max_days
FROM modes"""
