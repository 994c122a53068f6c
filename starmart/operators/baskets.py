"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.cleanse import CLEAN_LINES_SQL
from starmart.operators.joins import sent_if_few
from starmart.plans.star import Star
from starmart.sources.storage import stored


def products_bought_together(star: Star) -> DataFrame:
    """Pairs of products that share an order, with ``lift``: how much more often than by chance.

    A product counts once per order, under all its names and segments. Until the end it is known by the
    smallest of its keys. Each order is brought together once, as the list of its products; the pairs
    are formed from that list and counted before they are shuffled, so a pair of bestsellers leaves each
    task as one row.
    """
    keys = star.product_dim.select("prod_id", "product_id")
    products = keys.groupBy("product_id").agg(F.min("prod_id").alias("product"))
    product_of = stored(keys.join(products, "product_id").select("prod_id", "product"), "product-keys")
    baskets = stored(star.sales_fact.select("order_id", "prod_id").join(sent_if_few(product_of), "prod_id")
                     .groupBy("order_id").agg(F.collect_set("product").alias("products")).select("products"), "baskets")
    orders = baskets.count()
    held = sent_if_few(stored(baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
                              .join(products, "product"), "products-held"))
    pairs = (baskets.select("products", F.explode("products").alias("_x"))
             .select("_x", F.explode(F.filter("products", lambda other: other > F.col("_x"))).alias("_y"))
             .groupBy("_x", "_y").agg(F.count("*").alias("orders_together")))
    for end in ("_x", "_y"):
        pairs = (pairs.join(held.withColumnRenamed("product", end), end)
                 .withColumn(f"{end}_held", F.struct("product_id", "orders")).drop("product_id", "orders"))
    a, b = F.least("_x_held", "_y_held"), F.greatest("_x_held", "_y_held")
    counted = pairs.select(a["product_id"].alias("product_a"), b["product_id"].alias("product_b"), "orders_together",
                           a["orders"].alias("orders_a"), b["orders"].alias("orders_b"))
    together, by_a, by_b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return counted.withColumn("lift", together * F.lit(float(orders)) / (by_a * by_b))


# Reference SQL (DuckDB): the same pairs of the clean lines.
PRODUCTS_BOUGHT_TOGETHER_SQL = CLEAN_LINES_SQL + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM clean),
held AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, x.n AS orders_a, y.n AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN held x ON x.product_id = product_a JOIN held y ON y.product_id = product_b"""
