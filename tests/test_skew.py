"""Results stay exact when one customer, one replayed line or one copied row dominates."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart.operators import reports as R
from starmart.operators.cleanse import CLEANSE_ORDERS_SQL
from starmart.plans.star import StarBuild
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    # Made-up lines: a third belong to one customer, 4,000 replay one line, 1,000 copy one row.
    base = spark.range(30000).select(
        F.col("id").alias("row_id"),
        F.format_string("ZZ-2021-%06d", (F.col("id") / 3).cast("long")).alias("order_id"),
        F.expr("date_add(date'2021-01-01', cast(id % 365 as int))").alias("order_date"),
        F.expr("date_add(date'2021-01-03', cast(id % 365 as int))").alias("ship_date"),
        F.when(F.col("id") % 5 == 0, "Same Day").otherwise("Standard").alias("ship_mode"),
        F.when(F.col("id") % 3 == 0, F.lit("HB999999"))
         .otherwise(F.format_string("CU%06d", F.col("id") % 700)).alias("customer_id"),
        F.lit("Test Customer").alias("customer_name"), F.lit("Business").alias("segment"),
        F.lit("Westmark").alias("country"), F.format_string("City%d", F.col("id") % 40).alias("city"),
        F.lit("Normar").alias("state"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.lit("01234")).alias("postal_code"),
        F.lit("East").alias("region"), F.format_string("STA-LA-%08d", F.col("id") % 90).alias("product_id"),
        F.lit("Stationery").alias("category"), F.lit("Labels").alias("subcategory"),
        F.lit("Label").alias("product_name"),
        (F.col("id") % 997 / 10).cast("decimal(18,4)").alias("sales"), F.lit(1).alias("quantity"),
        F.lit(0).cast("decimal(4,2)").alias("discount"),
        ((F.col("id") % 37) - 10).cast("decimal(28,16)").alias("profit"),
        F.expr("timestamp'2021-06-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id)").alias("loaded_at"))
    replays = (base.where("row_id = 7").withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(3999))))
               .withColumn("row_id", F.col("k") + 100000).drop("k"))
    copies = (base.where("row_id = 8").withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(1000))))
              .drop("k"))
    lines = base.unionByName(replays).unionByName(copies).select(*[f.name for f in C.DELIVERED_ORDER_LINES.fields])
    folder = tmp_path_factory.mktemp("skewed")
    frame = lines.toPandas()
    frame["loaded_at"] = frame["loaded_at"].dt.tz_localize("UTC")
    table = pa.Table.from_pandas(frame, preserve_index=False)
    pq.write_table(table, folder / "order_lines.parquet", coerce_timestamps="us")
    return str(folder)


def test_skewed_cleanse_and_reports(spark, skewed_dir):
    lines = spark.read.schema(C.DELIVERED_ORDER_LINES).parquet(f"{skewed_dir}/order_lines.parquet")
    build = StarBuild(lines)
    assert build.clean.where("row_id >= 100000").count() == 0
    assert build.removed.count() == 4000
    assert_matches(build.clean, skewed_dir, CLEANSE_ORDERS_SQL)
    assert_matches(R.customers_summary(build), skewed_dir, R.CUSTOMERS_SUMMARY_SQL)
    assert_matches(R.sales_by_shipping_mode(build), skewed_dir, R.SALES_BY_SHIPPING_MODE_SQL, ordered=True)
    assert_matches(R.sales_by_geography(build), skewed_dir, R.SALES_BY_GEOGRAPHY_SQL)
