"""Contract checks and the data-quality audit against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from starmart.operators import constraints as K
from starmart.operators import quality as Q
from starmart.operators import reports as R
from starmart.operators import validation as V
from starmart.plans.star import Star
from starmart.sources.tables import read_order_lines, read_returns
from tests.oracle import assert_matches

LINE_CHECKS = {
    "check_not_null": (V.not_null_violations, V.CHECK_NOT_NULL_SQL),
    "check_text_length": (V.text_length_violations, V.CHECK_TEXT_LENGTH_SQL),
    "check_numeric_range": (V.numeric_range_violations, V.CHECK_NUMERIC_RANGE_SQL),
    "check_value_rules": (V.value_rule_violations, V.CHECK_VALUE_RULES_SQL),
    "check_primary_key": (lambda df: K.repeated_keys(df, "row_id"), K.CHECK_PRIMARY_KEY_SQL),
}

BUILD_CHECKS = {
    "check_unique": (K.check_unique, K.CHECK_UNIQUE_SQL, False),
    "check_foreign_key": (K.check_foreign_key, K.CHECK_FOREIGN_KEY_SQL, False),
    "check_calendar_coverage": (K.check_calendar_coverage, K.CHECK_CALENDAR_COVERAGE_SQL, False),
    "dq_orphans": (K.orphans, K.ORPHANS_SQL, False),
    "dq_row_counts": (Q.row_counts, Q.ROW_COUNTS_SQL, False),
    "dq_category_distribution": (Q.category_distribution, Q.CATEGORY_DISTRIBUTION_SQL, True),
    "dq_category_share": (lambda b: Q.category_share(Q.category_distribution(b)),
                          Q.CATEGORY_SHARE_SQL, False),
    "dq_duplicate_keys": (Q.duplicate_keys, Q.DUPLICATE_KEYS_SQL, False),
    "dq_staging_totals": (lambda b: Q.staging_totals(b.staged), Q.STAGING_TOTALS_SQL, False),
    "dq_fact_totals": (lambda b: Q.fact_totals(b.sales_fact), Q.FACT_TOTALS_SQL, False),
    "dq_customer_summary_totals": (lambda b: Q.customer_summary_totals(R.customers_summary(b)),
                                   Q.CUSTOMER_SUMMARY_TOTALS_SQL, False),
    "dq_shipping_totals": (lambda b: Q.shipping_totals(R.sales_by_shipping_mode(b)),
                           Q.SHIPPING_TOTALS_SQL, False),
    "dq_city_totals": (lambda b: Q.city_totals(R.profit_by_city(b)), Q.CITY_TOTALS_SQL, False),
    "dq_negative_profit": (lambda b: Q.negative_profit(b.sales_fact), Q.NEGATIVE_PROFIT_SQL, False),
    "dq_discount_range": (lambda b: Q.discount_range(b.sales_fact), Q.DISCOUNT_RANGE_SQL, False),
    "dq_date_range": (lambda b: Q.date_range(b.staged), Q.DATE_RANGE_SQL, False),
    "dq_reconciliation": (Q.reconciliation_of, Q.RECONCILIATION_SQL, False),
    "dq_lost_lines": (Q.lost_lines, Q.LOST_LINES_SQL, False),
    "dq_customer_name_conflicts": (lambda b: Q.customer_name_conflicts(b.clean),
                                   Q.CUSTOMER_NAME_CONFLICTS_SQL, False),
    "dq_product_variants": (lambda b: Q.product_variants(b.clean), Q.PRODUCT_VARIANTS_SQL, False),
    "dq_near_duplicate_members": (lambda b: Q.near_duplicate_members(b.clean),
                                  Q.NEAR_DUPLICATE_MEMBERS_SQL, False),
}


@pytest.mark.parametrize("name", list(LINE_CHECKS))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_line_checks(name, which, spark, small_dir, odd_dir):
    folder = small_dir if which == "small" else odd_dir
    job, sql = LINE_CHECKS[name]
    assert_matches(job(read_order_lines(spark, folder)), folder, sql)


@pytest.mark.parametrize("name", list(BUILD_CHECKS))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_build_checks(name, which, small_build, odd_build, small_dir, odd_dir):
    build, folder = (small_build, small_dir) if which == "small" else (odd_build, odd_dir)
    job, sql, ordered = BUILD_CHECKS[name]
    assert_matches(job(build), folder, sql, ordered)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_returns_orphans(which, spark, small_build, odd_build, small_dir, odd_dir):
    build, folder = (small_build, small_dir) if which == "small" else (odd_build, odd_dir)
    df = Q.returns_orphans(read_returns(spark, folder), build.staged)
    assert_matches(df, folder, Q.RETURNS_ORPHANS_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_reject_summary(which, spark, small_build, odd_build, small_dir, odd_dir):
    build, folder = (small_build, small_dir) if which == "small" else (odd_build, odd_dir)
    df = Q.reject_summary(read_order_lines(spark, folder), build)
    assert_matches(df, folder, Q.REJECT_SUMMARY_SQL)
    total = sum(r["rejected_rows"] for r in df.collect()) + build.clean.count()
    assert total == read_order_lines(spark, folder).count()


def test_audit_suite_equals_single_checks(odd_build):
    suite = {(r["check_name"], r["item"]): r["value"] for r in Q.audit_suite(odd_build).collect()}
    fact = Q.fact_totals(odd_build.sales_fact).first()
    assert suite[("dq_fact_totals", "total_records")] == str(fact["total_records"])
    assert suite[("dq_fact_totals", "avg_profit")] == str(fact["avg_profit"])
    for row in K.orphans(odd_build).collect():
        assert suite[("dq_orphans", f"{row['dimension']}.orphaned_records")] == str(row["orphaned_records"])
    for row in Q.duplicate_keys(odd_build).collect():
        item = f"{row['table_name']}|{row['customer_id']}.duplicate_count"
        assert suite[("dq_duplicate_keys", item)] == str(row["duplicate_count"])
    dates = Q.date_range(odd_build.staged).first()
    assert suite[("dq_date_range", "earliest_order")] == dates["earliest_order"].isoformat()
    assert "E" not in suite[("dq_discount_range", "avg_discount")]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_audit_suite_matches_reference_sql(which, small_build, odd_build, small_dir, odd_dir):
    build, folder = (small_build, small_dir) if which == "small" else (odd_build, odd_dir)
    assert_matches(Q.audit_suite(build), folder, Q.AUDIT_SUITE_SQL)


def test_normaliser_matches_its_rule(spark):
    # Made-up member values: case, inner and outer white space, composed and decomposed forms.
    values = ["Two  Day", " two day ", "TWO DAY", "Caf\u00e9", "Cafe\u0301", "Same\tDay", None]
    df = spark.createDataFrame([(v,) for v in values], "ship_mode string").select(
        "ship_mode", Q._normal_form_udf()("ship_mode").alias("n"))
    got = {r["ship_mode"]: r["n"] for r in df.collect()}
    assert got == {v: Q.normal_form(v) for v in values}
    assert got["Cafe\u0301"] == got["Caf\u00e9"] == "caf\u00e9"
    assert got["Same\tDay"] == "same day"


def test_checks_find_injected_defects(spark, small_build):
    # Deliberately damaged star tables made for the test.
    b = small_build
    ship = b.shipping_dim.unionByName(
        b.shipping_dim.limit(1).withColumn("ship_id", F.lit(10_000).cast("long")))
    fact = b.sales_fact
    first, second = [r["sales_id"] for r in fact.orderBy("sales_id").limit(2).collect()]
    fact = (fact.withColumn("geo_id", F.when(F.col("sales_id") == first, F.lit(None).cast("long"))
                            .otherwise(F.col("geo_id")))
                .withColumn("prod_id", F.when(F.col("sales_id") == second, F.lit(-5).cast("long"))
                            .otherwise(F.col("prod_id"))))
    day = fact.where(F.col("sales_id") == second).first()["order_date_id"]
    calendar = b.calendar_dim.where(F.col("dateid") != day)
    star = Star(ship, b.customer_dim, b.geo_dim, b.product_dim, calendar, fact)
    unique = K.check_unique(star).collect()
    assert [(r["table_name"], r["occurrences"]) for r in unique] == [("shipping_dim", 2)]
    missing = {r["dimension"]: r["missing_rows"] for r in K.check_foreign_key(star).collect()}
    assert missing == {"customer_dim": 0, "product_dim": 1, "shipping_dim": 0, "geo_dim": 0}
    orphans = {r["dimension"]: r["orphaned_records"] for r in K.orphans(star).collect()}
    assert orphans == {"customer_dim": 0, "product_dim": 1, "shipping_dim": 0, "geo_dim": 1}
    uncovered = {(r["date_key"], r["role"]) for r in K.check_calendar_coverage(star).collect()}
    assert (day, "order") in uncovered
