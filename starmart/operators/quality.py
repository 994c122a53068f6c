"""The data-quality audit: volumes, key integrity, control totals, anomalies, reconciliation.

Every check is a DataFrame over one build. Whole-table checks are single global
aggregates (partial aggregation per partition, one tiny final merge). Multi-row checks
group on keys with few values, and reports are reused rather than recomputed by hand.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import contracts as C
from starmart.functions.decimals import exact_mean, exact_sum, mean_half_up, percent_tenths_half_up
from starmart.functions import sql as S
from starmart.functions.text import joined
from starmart.operators.cleanse import CLEAN_LINES_SQL
from starmart.operators import constraints as K
from starmart.operators.constraints import ORPHANS_SQL
from starmart.operators import reports as R

D38_16 = T.DecimalType(38, 16)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _count_row(df: DataFrame, label: str) -> DataFrame:
    return df.agg(F.count("*").alias("record_count")).select(
        F.lit(label).alias("table_name"), "record_count")


def row_counts(build) -> DataFrame:
    """Rows of staging (before replay removal), the fact and the three main dimensions."""
    return _union([_count_row(build.staged, "stg.orders"),
                   _count_row(build.sales_fact, "dw.sales_fact"),
                   _count_row(build.customer_dim, "dw.customer_dim"),
                   _count_row(build.product_dim, "dw.product_dim"),
                   _count_row(build.geo_dim, "dw.geo_dim")])


def category_distribution(build) -> DataFrame:
    """Product dimension rows per category, largest first, ties by category."""
    return (build.product_dim.groupBy("category").agg(F.count("*").alias("product_count"))
            .orderBy(F.col("product_count").desc(), F.col("category").asc()))


def category_share(distribution: DataFrame) -> DataFrame:
    """Each category's percentage of product rows, half up to one decimal.

    The total comes from a window over the per-category rows, which are few.
    """
    total = F.sum("product_count").over(Window.partitionBy())
    return distribution.select("category", "product_count",
                               percent_tenths_half_up(F.col("product_count"), total).alias("pct"))


def duplicate_keys(build) -> DataFrame:
    """Customer, product and location (ignoring postal code) keys held by several rows."""
    def dup(dim: DataFrame, name: str, key: list[str]) -> DataFrame:
        return (dim.groupBy(*key).agg(F.count("*").alias("duplicate_count"))
                .where(F.col("duplicate_count") > 1)
                .select(F.lit(name).alias("table_name"),
                        joined([F.col(k) for k in key], "-").alias("customer_id"),
                        "duplicate_count"))
    return _union([dup(build.customer_dim, "customer_dim", ["customer_id"]),
                   dup(build.product_dim, "product_dim", ["product_id"]),
                   dup(build.geo_dim, "geo_dim", ["country", "city", "state"])])


def _money_totals(df: DataFrame) -> list[Column]:
    return [F.count("*").alias("total_records"),
            exact_sum("sales", 4).cast(C.SALES_TOTAL_TYPE).alias("total_sales"),
            exact_sum("profit", 16).cast(C.PROFIT_TOTAL_TYPE).alias("total_profit"),
            exact_mean("profit").alias("avg_profit")]


def staging_totals(staged: DataFrame) -> DataFrame:
    """Control totals and order-date bounds of the staged lines."""
    return staged.agg(*_money_totals(staged), F.min("order_date").alias("min_date"),
                      F.max("order_date").alias("max_date")).select(
        F.lit("stg.orders").alias("source"), "total_records", "total_sales", "total_profit",
        "avg_profit", "min_date", "max_date")


def fact_totals(fact: DataFrame) -> DataFrame:
    """Control totals of the fact."""
    return fact.agg(*_money_totals(fact)).select(
        F.lit("dw.sales_fact").alias("source"), "total_records", "total_sales", "total_profit",
        "avg_profit")


def customer_summary_totals(summary: DataFrame) -> DataFrame:
    """Rows and summed measures of the customer summary."""
    return summary.agg(
        F.count("*").alias("total_customers"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("long").alias("total_orders_view"),
        F.sum("total_sales").cast(C.SALES_TOTAL_TYPE).alias("total_sales_view"),
        F.sum("total_profit").cast(C.PROFIT_TOTAL_TYPE).alias("total_profit_view"))


def shipping_totals(report: DataFrame) -> DataFrame:
    """Rows and summed measures of the shipping-mode report."""
    return report.agg(
        F.count("*").alias("shipping_methods_count"),
        F.sum("total_sales").cast(C.SALES_TOTAL_TYPE).alias("total_sales_all_methods"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("long").alias("total_orders_all_methods"))


def city_totals(cities: DataFrame) -> DataFrame:
    """Distinct joined city strings, the unweighted mean of city means, and total profit."""
    return cities.agg(
        F.count_distinct(F.concat_ws("", "city", "state", "country")).alias("unique_cities"),
        mean_half_up(F.sum("avg_profit"), F.count("avg_profit")).alias("overall_avg_profit"),
        F.sum("total_profit").cast(C.PROFIT_TOTAL_TYPE).alias("overall_total_profit"))


def negative_profit(fact: DataFrame) -> DataFrame:
    """Number of loss-making fact lines (profit below zero)."""
    return fact.where(F.col("profit") < 0).agg(F.count("*").alias("negative_profit_count"))


def discount_range(fact: DataFrame) -> DataFrame:
    """Smallest, largest and exact mean discount (rounded half up to 16 places)."""
    return fact.agg(F.min("discount").alias("min_discount"), F.max("discount").alias("max_discount"),
                    exact_mean("discount").alias("avg_discount"))


def date_range(staged: DataFrame) -> DataFrame:
    """Earliest and latest staged order date and the days between them."""
    return staged.agg(F.min("order_date").alias("earliest_order"),
                      F.max("order_date").alias("latest_order")).select(
        "earliest_order", "latest_order",
        F.datediff("latest_order", "earliest_order").cast("int").alias("date_range"))


def reconciliation(staging: DataFrame, fact: DataFrame, summary: DataFrame, shipping: DataFrame,
                   cities: DataFrame) -> DataFrame:
    """Eight comparisons of control totals; ``passed`` when the difference is exactly zero.

    Inputs are the one-row outputs of the totals checks. They are stacked into
    ``(comparison, metric, role, value)`` rows and folded back per comparison, so no
    cross join is needed.
    """
    def side(df: DataFrame, comparison: str, metric: str, role: str, col: str) -> DataFrame:
        return df.select(F.lit(comparison).alias("comparison"), F.lit(metric).alias("metric"),
                         F.lit(role).alias("role"), F.col(col).cast(D38_16).alias("value"))

    parts = [
        side(staging, "staging_vs_fact", "records", "expected", "total_records"),
        side(fact, "staging_vs_fact", "records", "actual", "total_records"),
        side(staging, "staging_vs_fact", "sales", "expected", "total_sales"),
        side(fact, "staging_vs_fact", "sales", "actual", "total_sales"),
        side(staging, "staging_vs_fact", "profit", "expected", "total_profit"),
        side(fact, "staging_vs_fact", "profit", "actual", "total_profit"),
        side(fact, "customers_summary_vs_fact", "sales", "expected", "total_sales"),
        side(summary, "customers_summary_vs_fact", "sales", "actual", "total_sales_view"),
        side(fact, "customers_summary_vs_fact", "profit", "expected", "total_profit"),
        side(summary, "customers_summary_vs_fact", "profit", "actual", "total_profit_view"),
        side(fact, "shipping_vs_fact", "records", "expected", "total_records"),
        side(shipping, "shipping_vs_fact", "records", "actual", "total_orders_all_methods"),
        side(fact, "shipping_vs_fact", "sales", "expected", "total_sales"),
        side(shipping, "shipping_vs_fact", "sales", "actual", "total_sales_all_methods"),
        side(fact, "cities_vs_fact", "profit", "expected", "total_profit"),
        side(cities, "cities_vs_fact", "profit", "actual", "overall_total_profit"),
    ]
    folded = _union(parts).groupBy("comparison", "metric").agg(
        F.max(F.when(F.col("role") == "expected", F.col("value"))).alias("expected"),
        F.max(F.when(F.col("role") == "actual", F.col("value"))).alias("actual"))
    # Of two 37-digit numbers Spark keeps all 16 places; of 38-digit ones it drops the last.
    exact = T.DecimalType(37, 16)
    diff = F.col("actual").cast(exact) - F.col("expected").cast(exact)
    # (d / e) is rounded half up once at scale 6, i.e. 100 * d / e at scale 4.
    pct = F.when(F.col("expected") != 0,
                 ((F.col("difference") / F.col("expected")) * F.lit(100)).cast(T.DecimalType(38, 4)))
    return (folded.withColumn("difference", diff)
            .select("comparison", "metric", "expected", "actual", "difference",
                    pct.alias("difference_pct"),
                    F.coalesce(F.col("difference") == 0, F.lit(False)).alias("passed")))


def audit_checks(build) -> dict[str, DataFrame]:
    """The twelve audit checks of one build, by name."""
    fact = build.sales_fact
    return {
        "dq_row_counts": row_counts(build),
        "dq_category_distribution": category_distribution(build),
        "dq_duplicate_keys": duplicate_keys(build),
        "dq_orphans": K.orphans(build),
        "dq_staging_totals": staging_totals(build.staged),
        "dq_fact_totals": fact_totals(fact),
        "dq_customer_summary_totals": customer_summary_totals(R.customers_summary(build)),
        "dq_shipping_totals": shipping_totals(R.sales_by_shipping_mode(build)),
        "dq_city_totals": city_totals(R.profit_by_city(build)),
        "dq_negative_profit": negative_profit(fact),
        "dq_discount_range": discount_range(fact),
        "dq_date_range": date_range(build.staged),
    }


# Label columns of multi-row checks; their values name the row in the long audit table.
AUDIT_LABELS = {
    "dq_row_counts": ["table_name"],
    "dq_category_distribution": ["category"],
    "dq_duplicate_keys": ["table_name", "customer_id"],
    "dq_orphans": ["dimension"],
}


def long_form(check_name: str, df: DataFrame) -> DataFrame:
    """One ``(check_name, item, value)`` row per cell, label columns excepted."""
    labels = AUDIT_LABELS.get(check_name, [])
    cells = [c for c in df.columns if c not in labels]
    prefix = F.concat(joined([F.col(c) for c in labels], "|"), F.lit(".")) if labels else F.lit("")
    items = F.array(*[F.struct(F.concat(prefix, F.lit(c)).alias("item"),
                               F.col(c).cast("string").alias("value")) for c in cells])
    return df.select(F.lit(check_name).alias("check_name"), F.explode(items).alias("_c")).select(
        "check_name", "_c.item", "_c.value")


def audit_suite(build) -> DataFrame:
    """Every audit result of one build in one long table."""
    return _union([long_form(name, df) for name, df in audit_checks(build).items()])


def lost_lines(build) -> DataFrame:
    """Staged lines that did not reach the fact, with the line that replaced them."""
    return build.removed.select("row_id", "kept_row_id", "sales", "profit")


def customer_name_conflicts(clean: DataFrame) -> DataFrame:
    """Customers whose lines carry two or more names, with the name the dimension keeps."""
    return (clean.groupBy("customer_id")
            .agg(F.count_distinct("customer_name").alias("name_count"),
                 F.max_by("customer_name", "row_id").alias("latest_name"))
            .where(F.col("name_count") >= 2))


def product_variants(clean: DataFrame) -> DataFrame:
    """Product ids sold under two or more (name, category, subcategory) combinations."""
    return (clean.groupBy("product_id")
            .agg(F.count_distinct("product_name", "category", "subcategory").alias("variant_count"))
            .where(F.col("variant_count") >= 2))


def returns_orphans(returns: DataFrame, staged: DataFrame) -> DataFrame:
    """Return notices naming no staged order (exact text), with their number of rows."""
    notices = (returns.where(F.col("order_id").isNotNull())
               .groupBy("order_id").agg(F.count("*").alias("notices")))
    orders = staged.select("order_id").distinct()
    return notices.join(orders, "order_id", "left_anti")


def normal_form(text: str | None) -> str | None:
    """Unicode NFC, outer white space removed, inner runs as one space, lower case."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).lower()


def _normal_form_udf():
    """A vectorised :func:`normal_form`; defined locally so it ships with the task by value."""
    import unicodedata as ud

    def normalise(values: pd.Series) -> pd.Series:
        return values.map(lambda t: None if t is None
                          else " ".join(ud.normalize("NFC", t).split()).lower())

    return F.pandas_udf(normalise, T.StringType())


NEAR_DUPLICATE_ATTRIBUTES = ["ship_mode", "segment", "country", "state", "city", "customer_name"]


def near_duplicate_members(clean: DataFrame,
                           attributes: list[str] = NEAR_DUPLICATE_ATTRIBUTES) -> DataFrame:
    """Stored values whose normal form is shared with another stored value of the attribute.

    Lines are first reduced to ``(attribute, value, line_count)`` with partial aggregation;
    only those distinct values pass through the vectorised normaliser.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"))
                                for a in attributes]))
    values = (clean.select(cells.alias("_m")).select("_m.*")
              .groupBy("attribute", "value").agg(F.count("*").alias("line_count")))
    normed = values.withColumn("normalized", _normal_form_udf()("value"))
    forms = Window.partitionBy("attribute", "normalized")
    return (normed.withColumn("_values", F.count("*").over(forms))
            .where(F.col("_values") >= 2)
            .select("attribute", "value", "normalized", "line_count"))


def reconciliation_of(build) -> DataFrame:
    """Reconciliation of one build from its own totals checks."""
    checks = audit_checks(build)
    return reconciliation(checks["dq_staging_totals"], checks["dq_fact_totals"],
                          checks["dq_customer_summary_totals"], checks["dq_shipping_totals"],
                          checks["dq_city_totals"])


def reject_summary(lines: DataFrame, build) -> DataFrame:
    """Delivered rows that never become clean lines, counted by their first reason.

    Reasons in order: ``duplicate_row`` (second and later copies of a row), the staging
    rules, then ``replayed_line``. Only reasons with at least one row are listed.
    """
    copies = (lines.groupBy("row_id").agg((F.count("*") - 1).alias("_extra"))
              .agg(F.sum("_extra").alias("rejected_rows"))
              .select(F.lit("duplicate_row").alias("reason"), "rejected_rows"))
    rules = (build.staging.quarantine.groupBy(F.col("rule").alias("reason"))
             .agg(F.count("*").alias("rejected_rows")))
    replays = build.removed.agg(F.count("*").alias("rejected_rows")).select(
        F.lit("replayed_line").alias("reason"), "rejected_rows")
    return (_union([copies, rules, replays])
            .select("reason", F.col("rejected_rows").cast("long").alias("rejected_rows"))
            .where(F.col("rejected_rows") > 0))


# Reference SQL (DuckDB) for the audit, over the clean and staged lines of one build.
_PRODUCT_ROWS = """(SELECT DISTINCT product_id, product_name, category, subcategory, segment FROM clean)"""

ROW_COUNTS_SQL = CLEAN_LINES_SQL + f"""
SELECT 'stg.orders' AS table_name, CAST(count(*) AS BIGINT) AS record_count FROM staged
UNION ALL SELECT 'dw.sales_fact', count(*) FROM clean
UNION ALL SELECT 'dw.customer_dim', count(DISTINCT customer_id) FROM clean
UNION ALL SELECT 'dw.product_dim', count(*) FROM {_PRODUCT_ROWS}
UNION ALL SELECT 'dw.geo_dim', count(*) FROM (SELECT DISTINCT country, city, state, postal_code FROM clean)"""

CATEGORY_DISTRIBUTION_SQL = CLEAN_LINES_SQL + f"""
SELECT category, CAST(count(*) AS BIGINT) AS product_count FROM {_PRODUCT_ROWS}
GROUP BY category ORDER BY product_count DESC, category"""

CATEGORY_SHARE_SQL = CLEAN_LINES_SQL + f""",
dist AS (SELECT category, CAST(count(*) AS BIGINT) AS product_count FROM {_PRODUCT_ROWS} GROUP BY category)
SELECT category, product_count,
       CAST(CAST((2000 * product_count + t) // (2 * t) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(4,1)) AS pct
FROM dist, (SELECT sum(product_count) AS t FROM dist)"""

DUPLICATE_KEYS_SQL = CLEAN_LINES_SQL + f"""
SELECT 'customer_dim' AS table_name, customer_id, CAST(count(*) AS BIGINT) AS duplicate_count
FROM (SELECT DISTINCT customer_id FROM clean) GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product_dim', product_id, count(*) FROM {_PRODUCT_ROWS} GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'geo_dim', concat_ws('-', country, city, state), count(*)
FROM (SELECT DISTINCT country, city, state, postal_code FROM clean)
GROUP BY country, city, state HAVING count(*) > 1"""

_TOTALS = f"""CAST(count(*) AS BIGINT) AS total_records,
       CAST(sum(sales) AS DECIMAL(38,4)) AS total_sales,
       CAST(sum(profit) AS DECIMAL(38,16)) AS total_profit,
       {S.mean_half_up("sum(profit)", "count(profit)")} AS avg_profit"""

STAGING_TOTALS_SQL = CLEAN_LINES_SQL + f"""
SELECT 'stg.orders' AS source, {_TOTALS}, min(order_date) AS min_date, max(order_date) AS max_date
FROM staged"""

FACT_TOTALS_SQL = CLEAN_LINES_SQL + f"""
SELECT 'dw.sales_fact' AS source, {_TOTALS} FROM clean"""

CUSTOMER_SUMMARY_TOTALS_SQL = CLEAN_LINES_SQL + """,
per_city AS (SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(sales) AS s,
                    sum(profit) AS p FROM clean GROUP BY customer_id, city, state, country)
SELECT CAST(count(*) AS BIGINT) AS total_customers,
       CAST(coalesce(sum(total_orders), 0) AS BIGINT) AS total_orders_view,
       CAST(sum(s) AS DECIMAL(38,4)) AS total_sales_view,
       CAST(sum(p) AS DECIMAL(38,16)) AS total_profit_view FROM per_city"""

SHIPPING_TOTALS_SQL = CLEAN_LINES_SQL + """
SELECT CAST(count(DISTINCT ship_mode) AS BIGINT) AS shipping_methods_count,
       CAST(sum(sales) AS DECIMAL(38,4)) AS total_sales_all_methods,
       CAST(count(order_id) AS BIGINT) AS total_orders_all_methods FROM clean"""

CITY_TOTALS_SQL = CLEAN_LINES_SQL + f""",
cities AS (SELECT city, state, country, {S.mean_half_up("sum(profit)", "count(*)")} AS avg_profit,
                  sum(profit) AS total_profit FROM clean GROUP BY city, state, country)
SELECT CAST(count(DISTINCT concat(city, state, country)) AS BIGINT) AS unique_cities,
       {S.mean_half_up("sum(avg_profit)", "count(avg_profit)")} AS overall_avg_profit,
       CAST(sum(total_profit) AS DECIMAL(38,16)) AS overall_total_profit FROM cities"""

NEGATIVE_PROFIT_SQL = CLEAN_LINES_SQL + """
SELECT CAST(count(*) AS BIGINT) AS negative_profit_count FROM clean WHERE profit < 0"""

DISCOUNT_RANGE_SQL = CLEAN_LINES_SQL + f"""
SELECT min(discount) AS min_discount, max(discount) AS max_discount,
       {S.mean_half_up("sum(discount)", "count(discount)")} AS avg_discount FROM clean"""

DATE_RANGE_SQL = CLEAN_LINES_SQL + """
SELECT min(order_date) AS earliest_order, max(order_date) AS latest_order,
       CAST(max(order_date) - min(order_date) AS INTEGER) AS date_range FROM staged"""

_UNSCALED = "replace(CAST(CAST({x} AS DECIMAL(38,16)) AS VARCHAR), '.', '')::HUGEINT"
_PCT = ("CASE WHEN e <> 0 THEN CAST(CAST(sign(" + _UNSCALED.format(x="actual - expected") + ") * sign("
        + _UNSCALED.format(x="e") + ") * ((2 * abs(" + _UNSCALED.format(x="actual - expected")
        + ") * 1000000 + abs(" + _UNSCALED.format(x="e") + ")) // (2 * abs(" + _UNSCALED.format(x="e")
        + "))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(38,4)) END")

RECONCILIATION_SQL = CLEAN_LINES_SQL + """,
st AS (SELECT count(*) AS n, sum(sales) AS s, sum(profit) AS p FROM staged),
ft AS (SELECT count(*) AS n, sum(sales) AS s, sum(profit) AS p FROM clean),
cs AS (SELECT sum(s) AS s, sum(p) AS p FROM (SELECT sum(sales) AS s, sum(profit) AS p FROM clean
                                             GROUP BY customer_id, city, state, country)),
sh AS (SELECT sum(n) AS n, sum(s) AS s FROM (SELECT count(order_id) AS n, sum(sales) AS s FROM clean
                                             GROUP BY ship_mode)),
ci AS (SELECT sum(p) AS p FROM (SELECT sum(profit) AS p FROM clean GROUP BY city, state, country)),
pairs AS (
  SELECT 'staging_vs_fact' AS comparison, 'records' AS metric, CAST(st.n AS DECIMAL(38,16)) AS expected, CAST(ft.n AS DECIMAL(38,16)) AS actual FROM st, ft
  UNION ALL SELECT 'staging_vs_fact', 'sales', CAST(st.s AS DECIMAL(38,16)), CAST(ft.s AS DECIMAL(38,16)) FROM st, ft
  UNION ALL SELECT 'staging_vs_fact', 'profit', CAST(st.p AS DECIMAL(38,16)), CAST(ft.p AS DECIMAL(38,16)) FROM st, ft
  UNION ALL SELECT 'customers_summary_vs_fact', 'sales', CAST(ft.s AS DECIMAL(38,16)), CAST(cs.s AS DECIMAL(38,16)) FROM ft, cs
  UNION ALL SELECT 'customers_summary_vs_fact', 'profit', CAST(ft.p AS DECIMAL(38,16)), CAST(cs.p AS DECIMAL(38,16)) FROM ft, cs
  UNION ALL SELECT 'shipping_vs_fact', 'records', CAST(ft.n AS DECIMAL(38,16)), CAST(sh.n AS DECIMAL(38,16)) FROM ft, sh
  UNION ALL SELECT 'shipping_vs_fact', 'sales', CAST(ft.s AS DECIMAL(38,16)), CAST(sh.s AS DECIMAL(38,16)) FROM ft, sh
  UNION ALL SELECT 'cities_vs_fact', 'profit', CAST(ft.p AS DECIMAL(38,16)), CAST(ci.p AS DECIMAL(38,16)) FROM ft, ci),
typed AS (SELECT comparison, metric, CAST(expected AS DECIMAL(38,16)) AS expected,
                 CAST(actual AS DECIMAL(38,16)) AS actual, CAST(expected AS DECIMAL(38,16)) AS e FROM pairs)
SELECT comparison, metric, expected, actual, CAST(actual - expected AS DECIMAL(38,16)) AS difference,
       """ + _PCT + """ AS difference_pct, coalesce(actual - expected = 0, false) AS passed
FROM typed"""

LOST_LINES_SQL = CLEAN_LINES_SQL + """
SELECT row_id, kept_row_id, sales, profit FROM removed"""

CUSTOMER_NAME_CONFLICTS_SQL = CLEAN_LINES_SQL + """
SELECT customer_id, CAST(count(DISTINCT customer_name) AS BIGINT) AS name_count,
       arg_max(customer_name, row_id) AS latest_name
FROM clean GROUP BY customer_id HAVING count(DISTINCT customer_name) >= 2"""

PRODUCT_VARIANTS_SQL = CLEAN_LINES_SQL + """
SELECT product_id, CAST(count(*) AS BIGINT) AS variant_count
FROM (SELECT DISTINCT product_id, product_name, category, subcategory FROM clean)
GROUP BY product_id HAVING count(*) >= 2"""

RETURNS_ORPHANS_SQL = CLEAN_LINES_SQL + """
SELECT order_id, CAST(count(*) AS BIGINT) AS notices FROM order_returns
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM staged)
GROUP BY order_id"""

NEAR_DUPLICATE_MEMBERS_SQL = CLEAN_LINES_SQL + """,
cells AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{a}' AS attribute, {a} AS value FROM clean" for a in NEAR_DUPLICATE_ATTRIBUTES) + """),
vals AS (SELECT attribute, value, CAST(count(*) AS BIGINT) AS line_count FROM cells GROUP BY ALL),
normed AS (SELECT attribute, value,
                  lower(regexp_replace(regexp_replace(nfc_normalize(value), '^\\s+|\\s+$', '', 'g'),
                                       '\\s+', ' ', 'g')) AS normalized, line_count FROM vals)
SELECT attribute, value, normalized, line_count FROM normed
QUALIFY count(*) OVER (PARTITION BY attribute, normalized) >= 2"""

REJECT_SUMMARY_SQL = CLEAN_LINES_SQL + """,
reasons AS (
  SELECT 'duplicate_row' AS reason, (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM delivered) AS n
  UNION ALL SELECT rule, count(*) FROM tagged WHERE rule IS NOT NULL GROUP BY rule
  UNION ALL SELECT 'replayed_line', count(*) FROM removed)
SELECT reason, CAST(n AS BIGINT) AS rejected_rows FROM reasons WHERE n > 0"""


def _cells(check: str, sql: str, cells: list[str], labels: list[str] | None = None) -> str:
    label = (" || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in labels) + " || '.' || ") if labels else ""
    return "\nUNION ALL ".join(
        f"SELECT '{check}' AS check_name, {label}'{c}' AS item, CAST({c} AS VARCHAR) AS value "
        f"FROM ({sql}) AS t" for c in cells)


AUDIT_SUITE_SQL = "\nUNION ALL ".join([
    _cells("dq_row_counts", ROW_COUNTS_SQL, ["record_count"], ["table_name"]),
    _cells("dq_category_distribution", CATEGORY_DISTRIBUTION_SQL, ["product_count"], ["category"]),
    _cells("dq_duplicate_keys", DUPLICATE_KEYS_SQL, ["duplicate_count"], ["table_name", "customer_id"]),
    _cells("dq_orphans", ORPHANS_SQL, ["orphaned_records"], ["dimension"]),
    _cells("dq_staging_totals", STAGING_TOTALS_SQL,
           ["source", "total_records", "total_sales", "total_profit", "avg_profit", "min_date", "max_date"]),
    _cells("dq_fact_totals", FACT_TOTALS_SQL,
           ["source", "total_records", "total_sales", "total_profit", "avg_profit"]),
    _cells("dq_customer_summary_totals", CUSTOMER_SUMMARY_TOTALS_SQL,
           ["total_customers", "total_orders_view", "total_sales_view", "total_profit_view"]),
    _cells("dq_shipping_totals", SHIPPING_TOTALS_SQL,
           ["shipping_methods_count", "total_sales_all_methods", "total_orders_all_methods"]),
    _cells("dq_city_totals", CITY_TOTALS_SQL, ["unique_cities", "overall_avg_profit", "overall_total_profit"]),
    _cells("dq_negative_profit", NEGATIVE_PROFIT_SQL, ["negative_profit_count"]),
    _cells("dq_discount_range", DISCOUNT_RANGE_SQL, ["min_discount", "max_discount", "avg_discount"]),
    _cells("dq_date_range", DATE_RANGE_SQL, ["earliest_order", "latest_order", "date_range"]),
])
