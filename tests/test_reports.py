"""Reports and star tables against their reference SQL, on the small tables and the odd ones."""

import pytest

from starmart.functions.decimals import ratio_half_up
from starmart.operators import dimensions as D
from starmart.operators import fact as FT
from starmart.operators import reports as R
from starmart.operators.cleanse import CLEANSE_ORDERS_SQL
from starmart.operators.keys import surrogate_keys
from starmart.operators.staging import STAGE_ORDERS_SQL
from tests.oracle import assert_matches

CASES = {
    "stage_orders": (lambda b: b.staged, STAGE_ORDERS_SQL, False),
    "cleanse_orders": (lambda b: b.clean, CLEANSE_ORDERS_SQL, False),
    "dim_shipping": (lambda b: b.shipping_dim, D.DIM_SHIPPING_SQL, False),
    "dim_customer": (lambda b: b.customer_dim, D.DIM_CUSTOMER_SQL, False),
    "dim_customer_segment": (lambda b: b.customer_segment_dim, D.DIM_CUSTOMER_SEGMENT_SQL, False),
    "dim_geo": (lambda b: b.geo_dim, D.DIM_GEO_SQL, False),
    "dim_product": (lambda b: b.product_dim, D.DIM_PRODUCT_SQL, False),
    "dim_calendar": (lambda b: b.calendar_dim, D.DIM_CALENDAR_SQL, False),
    "surrogate_keys": (lambda b: surrogate_keys(b.clean, ["customer_id"], "cust_id"),
                       D.SURROGATE_KEYS_SQL, False),
    "fact_sales": (lambda b: b.sales_fact, FT.FACT_SALES_SQL, False),
    "sales_by_shipping_mode": (R.sales_by_shipping_mode, R.SALES_BY_SHIPPING_MODE_SQL, True),
    "top_cities_by_avg_profit": (R.top_cities_by_avg_profit, R.TOP_CITIES_BY_AVG_PROFIT_SQL, True),
    "profit_by_city": (R.profit_by_city, R.PROFIT_BY_CITY_SQL, False),
    "sales_by_category": (R.sales_by_category, R.SALES_BY_CATEGORY_SQL, False),
    "sales_by_geography": (R.sales_by_geography, R.SALES_BY_GEOGRAPHY_SQL, False),
    "sales_by_month": (R.sales_by_month, R.SALES_BY_MONTH_SQL, True),
    "delivery_times": (R.delivery_times, R.DELIVERY_TIMES_SQL, False),
    "customers_summary": (R.customers_summary, R.CUSTOMERS_SUMMARY_SQL, False),
    "customers_summary_segment": (
        lambda b: R.customers_summary(b, customers=b.customer_segment_dim),
        R.CUSTOMERS_SUMMARY_SEGMENT_SQL, False),
}


@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql_small(name, small_build, small_dir):
    job, sql, ordered = CASES[name]
    assert_matches(job(small_build), small_dir, sql, ordered)


@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql_odd(name, odd_build, odd_dir):
    job, sql, ordered = CASES[name]
    assert_matches(job(odd_build), odd_dir, sql, ordered)


@pytest.mark.parametrize("report,groups,exact", [
    (R.approx_orders_by_category, ["category"], R.sales_by_category),
    (R.approx_orders_by_geography, ["country", "state", "city"], R.sales_by_geography),
])
def test_approximate_orders_within_five_percent(report, groups, exact, odd_build):
    approx = {tuple(r[g] for g in groups): r["approx_orders"] for r in report(odd_build).collect()}
    truth = {tuple(r[g] for g in groups): r["order_count"] for r in exact(odd_build).collect()}
    assert approx.keys() == truth.keys()
    for k, n in truth.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_approximate_orders_per_customer_city(odd_build):
    keys = ["customer_id", "city", "state", "country"]
    approx = {tuple(r[k] for k in keys): r["approx_orders"]
              for r in R.approx_orders_per_customer_city(odd_build).collect()}
    truth = {tuple(r[k] for k in keys): r["total_orders"]
             for r in R.customers_summary(odd_build).collect() if r["total_orders"] > 0}
    assert approx.keys() == truth.keys()
    for k, n in truth.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_returned_sales_by_category(which, spark, small_build, odd_build, small_dir, odd_dir):
    from starmart.operators.staging import stage_returns
    from starmart.sources.tables import read_returns
    build, folder = (small_build, small_dir) if which == "small" else (odd_build, odd_dir)
    returns = stage_returns(read_returns(spark, folder)).rows
    assert_matches(R.returned_sales_by_category(build, returns), folder,
                   R.RETURNED_SALES_BY_CATEGORY_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sales_by_manager(which, spark, small_build, odd_build, small_dir, odd_dir):
    from starmart.operators.staging import stage_managers
    from starmart.sources.tables import read_managers
    build, folder = (small_build, small_dir) if which == "small" else (odd_build, odd_dir)
    managers = stage_managers(read_managers(spark, folder)).rows
    assert_matches(R.sales_by_manager(build.clean, managers), folder, R.SALES_BY_MANAGER_SQL)


def test_ratio_rounds_half_away_from_zero_once(spark):
    cases = [("1", "3", "0.3333"), ("0.0001", "2", "0.0001"), ("-0.0001", "2", "-0.0001"),
             ("1.2345", "-10", "-0.1235"), ("0.4999", "10000", "0.0000"), ("1", "0", None), (None, "1", None)]
    rows = spark.createDataFrame(cases, "a string, b string, wanted string")
    number = "decimal(28,4)"
    found = rows.select("wanted", ratio_half_up(rows.a.cast(number), rows.b.cast(number)).cast("string").alias("r"))
    assert all(r.wanted == r.r for r in found.collect())
