"""Lookups by key, returns, scores, restated months, baskets and profiles."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart.operators import baskets as B
from starmart.operators import lookups as LK
from starmart.operators import profile as PR
from starmart.operators import restatement as RS
from starmart.operators import returns as RT
from starmart.operators import scores as SC
from starmart.operators.staging import stage_returns
from starmart.sources import storage as IO
from starmart.sources import tables as TB
from tests.oracle import assert_matches


@pytest.fixture(params=["small", "odd"])
def build_and_folder(request, small_build, odd_build, small_dir, odd_dir):
    return (small_build, small_dir) if request.param == "small" else (odd_build, odd_dir)


@pytest.mark.parametrize("job, sql", [
    (LK.lines_like_the_first, LK.FACT_KEY_LOOKUPS_SQL),
    (SC.customer_scores, SC.CUSTOMER_SCORES_SQL),
    (lambda build: RS.sales_restatement(build.clean), RS.SALES_RESTATEMENT_SQL),
    (B.products_bought_together, B.PRODUCTS_BOUGHT_TOGETHER_SQL),
], ids=["lookups", "scores", "restatement", "baskets"])
def test_matches_reference_sql(build_and_folder, job, sql):
    build, folder = build_and_folder
    assert_matches(job(build), folder, sql)


def test_returned_lines(spark, build_and_folder):
    build, folder = build_and_folder
    notices = stage_returns(TB.read_returns(spark, folder)).rows
    loaded = build.returned_lines(notices)
    assert_matches(loaded.rows, folder, RT.LOAD_RETURNS_SQL)
    again = build.returned_lines(notices.unionByName(notices))
    assert again.rows.drop("notices").exceptAll(loaded.rows.drop("notices")).isEmpty()
    assert again.quarantine.count() == 2 * loaded.quarantine.count()


def test_damaged_and_false_notices(spark):
    # Made-up notices for made-up orders.
    fact = spark.createDataFrame([(1, "AB-1"), (2, "AB-1"), (3, "AB-2"), (4, "AB-3")], "sales_id long, order_id string")
    notices = spark.createDataFrame([(" ab-1\t", True), ("AB-1", False), ("AB-1", True), ("ab-2", False), ("AB-9", False)],
                                    "order_id string, returned boolean")
    returned, unknown = RT.match_returns(fact, notices)
    assert sorted(map(tuple, returned.collect())) == [(1, "AB-1", 2), (2, "AB-1", 2)]
    assert [r["order_id"] for r in unknown.collect()] == ["AB-9"]


def test_profiles(spark, build_and_folder):
    _, folder = build_and_folder
    got = PR.profile_deliveries(*[read(spark, folder) for read in (
        TB.read_order_lines, TB.read_feed_csv, TB.read_returns, TB.read_managers)])
    assert_matches(got, folder, PR.PROFILE_DELIVERIES_SQL)


def test_profile_of_an_empty_column(spark):
    rows = spark.createDataFrame([(None, "a  "), (None, None)], "amount decimal(28,16), word string")
    got = {r["column_name"]: tuple(r)[2:] for r in PR.profile(rows, "t").collect()}
    assert got == {"amount": (2, 2, 0, None, None, None), "word": (2, 1, 1, "a  ", "a  ", 1)}


@pytest.mark.parametrize("key, wanted", [("cust_id", 77), ("prod_id", 4321), ("ship_id", 3), ("geo_id", 12)])
def test_lookups_skip_row_groups(spark, tmp_path, key, wanted):
    lines = spark.range(200_000).select(
        F.col("id").alias("sales_id"), (F.xxhash64("id", F.lit("c")) % 20_000).alias("cust_id"), F.lit(20240101).alias("order_date_id"),
        F.lit(20240102).alias("ship_date_id"), (F.xxhash64("id", F.lit("p")) % 20_000).alias("prod_id"),
        (F.col("id") % 4).alias("ship_id"), F.pmod(F.hash("id"), F.lit(50)).cast("long").alias("geo_id"),
        F.lit("AB-2024-000001").alias("order_id"), F.lit(1).cast(C.SALES_TYPE).alias("sales"),
        F.lit(1).cast(C.PROFIT_TYPE).alias("profit"), F.lit(1).alias("quantity"), F.lit(0).cast(C.DISCOUNT_TYPE).alias("discount"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        IO.write_keyed_fact(lines, str(tmp_path / "fact"))
        found = IO.read_fact(spark, str(tmp_path / "fact")).where(F.col(key) == wanted)
        rows = found.collect()
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        read = scan.metrics().apply("numOutputRows").value()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(rows) == lines.where(F.col(key) == wanted).count() > 0
    assert read < 100_000


def test_scores_share_a_value(spark):
    # Made-up customers: sales of 1, 2, 2, 2 and 9.
    fact = spark.createDataFrame([(i, 20240100 + i, f"o{i}", s) for i, s in enumerate([1, 2, 2, 2, 9], 1)],
                                 "cust_id long, order_date_id int, order_id string, sales int")
    names = spark.createDataFrame([(i, f"c{i}", "x") for i in range(1, 6)], C.CUSTOMER_DIM)
    got = SC.customer_scores(SimpleNamespace(sales_fact=fact, customer_dim=names)).orderBy("customer_id").collect()
    assert [r["sales_score"] for r in got] == [1, 2, 2, 2, 5]
    assert [r["recency_score"] for r in got] == [1, 2, 3, 4, 5]
    assert [r["order_score"] for r in got] == [1] * 5
    assert [r["recency_days"] for r in got] == [4, 3, 2, 1, 0]


def test_a_late_line_changes_later_reports_only(spark):
    # Made-up lines: order A gains a line in March, after its month has ended.
    day = dt.date
    at = lambda m, d: dt.datetime(2024, m, d, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame([("A", day(2024, 1, 5), 10, 1, at(1, 6)), ("A", day(2024, 1, 5), 5, 1, at(3, 1)),
                                   ("B", day(2024, 1, 9), 1, 1, at(3, 31))],
                                  "order_id string, order_date date, sales int, profit int, loaded_at timestamp")
    got = RS.sales_restatement(lines).orderBy("reported_month").collect()
    assert [(r["reported_month"].month, r["order_count"], r["total_sales"], r["sales_change"]) for r in got] == [
        (1, 1, 10, None), (2, 1, 10, 0), (3, 2, 16, 6)]
