"""Runnable jobs: each takes a session and the folder holding the delivered tables.

Every job reads the delivered Parquet tables (``order_lines``, ``order_feed_csv``,
``order_returns``, ``region_managers``) in that folder and returns a DataFrame. Jobs that
report on the star build it from the delivered lines with :class:`StarBuild`; a deployed
warehouse runs :func:`starmart.plans.warehouse.refresh` once and points the report
operators at the published star instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart.operators import baskets as B
from starmart.operators import conform as CF
from starmart.operators import constraints as CK
from starmart.operators import cube as CU
from starmart.operators import forecast as FC
from starmart.operators import history as H
from starmart.operators import keys as K
from starmart.operators import lookups as LK
from starmart.operators import profile as PR
from starmart.operators import quality as Q
from starmart.operators import reports as R
from starmart.operators import restatement as RS
from starmart.operators import scores as SC
from starmart.operators import staging as ST
from starmart.operators import validation as V
from starmart.plans import incremental as INC
from starmart.plans import warehouse as WH
from starmart.plans.recovery import CsvQuarantine
from starmart.plans.star import StarBuild
from starmart.sources import storage as IO
from starmart.sources.csv_feed import stage_feed
from starmart.streaming import ingest as SI
from starmart.sources.tables import read_feed_csv, read_managers, read_order_lines, read_returns


_BUILDS: dict[tuple[str, str], StarBuild] = {}


def load_star(spark: SparkSession, source_dir: str, root: str | None = None) -> tuple[WH.Warehouse, StarBuild]:
    """Start a new star load over the delivered order lines; reports of this session then read it."""
    wh = WH.Warehouse(spark, root or WH.default_root(spark, source_dir))
    build = wh.start_build(read_order_lines(spark, source_dir))
    _BUILDS[spark.sparkContext.applicationId, source_dir.rstrip("/")] = build
    return wh, build


def star_build(spark: SparkSession, source_dir: str) -> StarBuild:
    """The session's latest star load over ``source_dir``; the first report starts one.

    Reports read its written tables and never the delivered lines. New deliveries are seen
    after the next load (``build_star`` or ``warehouse_refresh``).
    """
    return (_BUILDS.get((spark.sparkContext.applicationId, source_dir.rstrip("/")))
            or load_star(spark, source_dir)[1])


# Reports -------------------------------------------------------------------------------

def sales_by_shipping_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total sales and number of lines per shipping mode, highest sales first."""
    return R.sales_by_shipping_mode(star_build(spark, source_dir))


def customers_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders, sales and profit per customer and delivery city; idle customers get one row with 0 orders."""
    return R.customers_summary(star_build(spark, source_dir))


def customers_summary_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer summary with the segment of each customer's latest line."""
    build = star_build(spark, source_dir)
    return R.customers_summary(build, customers=build.customer_segment_dim)


def top_cities_by_avg_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten (city, state, country) groups with the highest exact mean line profit."""
    return R.top_cities_by_avg_profit(star_build(spark, source_dir))


def profit_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and total profit and line count for every delivery city."""
    return R.profit_by_city(star_build(spark, source_dir))


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders, sales, profit and mean line profit per product category."""
    return R.sales_by_category(star_build(spark, source_dir))


def sales_by_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders, sales, profit and mean line profit per country, state and city."""
    return R.sales_by_geography(star_build(spark, source_dir))


def approx_orders_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct order counts per category, within a few percent."""
    return R.approx_orders_by_category(star_build(spark, source_dir))


def approx_orders_by_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct order counts per country, state and city."""
    return R.approx_orders_by_geography(star_build(spark, source_dir))


def approx_orders_per_customer_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct order counts per customer and delivery city."""
    return R.approx_orders_per_customer_city(star_build(spark, source_dir))


# Staging and star tables ----------------------------------------------------------------

def stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered lines that pass the staging contract, typed to the staging schema."""
    return star_build(spark, source_dir).staged


def cleanse_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged lines without replays: of equal lines only the lowest row_id stays."""
    return star_build(spark, source_dir).clean


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense keys 1..n for the customers of the clean lines, in code-point order."""
    return K.surrogate_keys(star_build(spark, source_dir).clean, ["customer_id"], "cust_id")


def dim_shipping(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct shipping mode of the clean lines."""
    return star_build(spark, source_dir).shipping_dim


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer; the name of the customer's highest-row_id line."""
    return star_build(spark, source_dir).customer_dim


def dim_customer_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension with name and segment from the same latest line."""
    return star_build(spark, source_dir).customer_segment_dim


def dim_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct delivery location, a NULL postal code being a value of its own."""
    return star_build(spark, source_dir).geo_dim


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct product, name, category, subcategory and customer segment."""
    return star_build(spark, source_dir).product_dim


def dim_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per day from the earliest to the latest order or shipping date."""
    return star_build(spark, source_dir).calendar_dim


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per clean line with its four dimension keys and yyyymmdd date keys."""
    return star_build(spark, source_dir).sales_fact


# Contract checks on the delivered lines ---------------------------------------------------

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """(row_id, column) for every required column a delivered line leaves NULL."""
    return V.not_null_violations(read_order_lines(spark, source_dir))


def check_text_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """(row_id, column, length, limit) for text longer than declared, trailing spaces aside."""
    return V.text_length_violations(read_order_lines(spark, source_dir))


def check_numeric_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """(row_id, column, value) for money that does not fit its staging decimal type."""
    return V.numeric_range_violations(read_order_lines(spark, source_dir))


def check_value_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """(row_id, rule) for shipping before ordering, discounts outside 0-1, non-positive quantities."""
    return V.value_rule_violations(read_order_lines(spark, source_dir))


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line ids carried by more than one delivered row, with their number of rows."""
    return CK.repeated_keys(read_order_lines(spark, source_dir), "row_id")


# Key checks of the star ------------------------------------------------------------------

def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension business keys held by two or more rows (empty for a correct build)."""
    return CK.check_unique(star_build(spark, source_dir))


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose non-NULL key matches no member, for each of four dimensions."""
    return CK.check_foreign_key(star_build(spark, source_dir))


def check_calendar_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact date keys the calendar does not cover (empty for a correct build)."""
    return CK.check_calendar_coverage(star_build(spark, source_dir))


# Data-quality audit ----------------------------------------------------------------------

def dq_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of staging, the fact and the customer, product and geography dimensions."""
    return Q.row_counts(star_build(spark, source_dir))


def dq_category_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension rows per category, largest first."""
    return Q.category_distribution(star_build(spark, source_dir))


def dq_category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's percentage of product dimension rows, to one decimal."""
    return Q.category_share(Q.category_distribution(star_build(spark, source_dir)))


def dq_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids, product ids and (country, city, state) held by several dimension rows."""
    return Q.duplicate_keys(star_build(spark, source_dir))


def dq_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose key matches no member, NULL keys included, for four dimensions."""
    return CK.orphans(star_build(spark, source_dir))


def dq_staging_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, exact sums and mean profit, and order-date bounds of the staged lines."""
    return Q.staging_totals(star_build(spark, source_dir).staged)


def dq_fact_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, exact sums and mean profit of the fact."""
    return Q.fact_totals(star_build(spark, source_dir).sales_fact)


def dq_customer_summary_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and summed measures of the customer summary."""
    return Q.customer_summary_totals(R.customers_summary(star_build(spark, source_dir)))


def dq_shipping_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and summed measures of the shipping report."""
    return Q.shipping_totals(R.sales_by_shipping_mode(star_build(spark, source_dir)))


def dq_city_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct joined city strings, mean of city means and total profit of the city report."""
    return Q.city_totals(R.profit_by_city(star_build(spark, source_dir)))


def dq_negative_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of fact lines with profit below zero."""
    return Q.negative_profit(star_build(spark, source_dir).sales_fact)


def dq_discount_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smallest, largest and exact mean discount of the fact."""
    return Q.discount_range(star_build(spark, source_dir).sales_fact)


def dq_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest staged order date and the days between them."""
    return Q.date_range(star_build(spark, source_dir).staged)


def dq_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging against fact and each report against fact, with differences and a pass flag."""
    return Q.reconciliation_of(star_build(spark, source_dir))


def dq_audit_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every audit result of one build as (check, item, value) text rows."""
    return Q.audit_suite(star_build(spark, source_dir))


def dq_lost_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged lines that did not reach the fact, with the line that replaced each."""
    return Q.lost_lines(star_build(spark, source_dir))


def dq_customer_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose lines carry several names, with the name the dimension keeps."""
    return Q.customer_name_conflicts(star_build(spark, source_dir).clean)


def dq_product_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids sold under several (name, category, subcategory) combinations."""
    return Q.product_variants(star_build(spark, source_dir).clean)


def dq_returns_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return notices naming no staged order, with their number of rows."""
    return Q.returns_orphans(read_returns(spark, source_dir), star_build(spark, source_dir).staged)


def dq_near_duplicate_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored values that differ only in case, spacing or Unicode form from another."""
    return Q.near_duplicate_members(star_build(spark, source_dir).clean)


def load_reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered rows that never become clean lines, counted by their first reason."""
    return Q.reject_summary(read_order_lines(spark, source_dir), star_build(spark, source_dir))


def stage_orders_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted rows of the delivered CSV files, one per row_id, with file and line number."""
    return stage_feed(read_feed_csv(spark, source_dir)).rows


def recover_csv_rejects(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load quarantined CSV lines whose only fault is a date written day first; return them.

    The rest stays in the quarantine. Running it again loads nothing twice.
    """
    quarantine = CsvQuarantine(spark, root or f"{WH.default_root(spark, source_dir)}/csv")
    quarantine.repair(read_feed_csv(spark, source_dir))
    return quarantine.recovered()


def _staging_table(spark: SparkSession, source_dir: str, root: str | None, name: str, staged: ST.Staged) -> DataFrame:
    """Write a staging table and its quarantine into the warehouse; return the table."""
    wh, load = WH.Warehouse(spark, root or WH.default_root(spark, source_dir)), WH.new_build_id()
    wh.store(load, f"{name}_quarantine", staged.quarantine)
    return wh.store(load, name, staged.rows)


def stage_returns(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Return notices with both values present and a valid order id length; repeats kept."""
    return _staging_table(spark, source_dir, root, "returns", ST.stage_returns(read_returns(spark, source_dir)))


def stage_managers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Regional managers, one per person; a person with two regions is quarantined."""
    return _staging_table(spark, source_dir, root, "people", ST.stage_managers(read_managers(spark, source_dir)))


# Warehouse: written, checked and published builds ----------------------------------------

def _published(wh: WH.Warehouse, build: StarBuild) -> StarBuild:
    """Publish a build; a build with broken keys is an error and leaves the published one in place."""
    if not wh.build_and_publish(build).passed:
        raise RuntimeError(f"build {build.build_id} failed its key checks; the published build stays")
    return build


def build_star(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stage, cleanse and build the star in a new place, check its keys, and publish it."""
    return WH.star_counts(_published(*load_star(spark, source_dir, root)).star)


def publish_report_views(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish a build of the star and the four report views over it; count their rows."""
    _published(*load_star(spark, source_dir, root))
    return WH.view_counts(spark)


def rollback_star(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish two builds, go back to the first, and read all tables and views after each step.

    The first build holds the delivered order lines, the second those of the CSV files too.
    """
    wh, first = load_star(spark, source_dir, root)
    rows = [WH.published_totals(_published(wh, first) and wh, 1)]
    both = first.staged.unionByName(_csv_lines(stage_feed(read_feed_csv(spark, source_dir)).rows))
    _published(wh, wh.start_build(staged_lines=both, known=first.registers))
    rows.append(WH.published_totals(wh, 2))
    wh.roll_back()
    rows.append(WH.published_totals(wh, 3))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def star_rebuild(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The fact after a further delivery, with all members known before keeping their keys.

    The star of the delivered order lines is built and published first. The new one is built in
    full from these and the lines of the CSV files, extends the first one's keys, and replaces it
    when its checks pass.
    """
    wh, first = load_star(spark, source_dir, root)
    _published(wh, first)
    both = first.staged.unionByName(_csv_lines(stage_feed(read_feed_csv(spark, source_dir)).rows))
    return _published(wh, wh.start_build(staged_lines=both, known=wh.registers(first.build_id))).sales_fact


def data_dictionary(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the warehouse, then list its tables, views and columns as the catalog describes them."""
    root = root or WH.default_root(spark, source_dir)
    warehouse_refresh(spark, source_dir, root)
    return WH.Warehouse(spark, root).data_dictionary()


def fact_clustered_lookup(spark: SparkSession, source_dir: str, first_day: int = 20230101,
                          last_day: int = 20230331, root: str | None = None) -> DataFrame:
    """Write the fact clustered by order date, then read one date range back from it."""
    wh, build = (WH.Warehouse(spark, root), None) if root else (None, star_build(spark, source_dir))
    if build is None:
        build = wh.start_build(read_order_lines(spark, source_dir))
    build.star
    return IO.read_fact_range(spark, build.path("dw", "sales_fact"), first_day, last_day)


def export_report_csv(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the shipping and top-cities reports as CSV files; return their lines."""
    root = root or WH.default_root(spark, source_dir)
    folder = f"{root}/exports/{WH.new_build_id()}"
    build = star_build(spark, source_dir)
    shipping = IO.csv_lines(R.sales_by_shipping_mode(build),
                            [F.col("total_sales").desc_nulls_first(), F.col("shipping_mode")], "shipping")
    cities = IO.csv_lines(R.top_cities_by_avg_profit(build),
                          [F.col("avg_profit").desc_nulls_first(), "city", "state", "country"], "cities")
    IO.write_csv_lines(shipping, f"{folder}/shipping")
    IO.write_csv_lines(cities, f"{folder}/cities")
    return shipping.unionByName(cities)


def _csv_lines(rows: DataFrame) -> DataFrame:
    """Accepted CSV rows with the columns of staged order lines; they carry no load time."""
    return rows.select(*C.ORDER_COLUMNS, F.lit(None).cast("timestamp").alias("loaded_at"))


def warehouse_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Provision, stage all deliveries, build, audit, and publish only when the audit passes.

    Members of the published build keep their keys. Returns the reconciliation of the build that is
    published afterwards: the new one when its orphan and uniqueness checks pass, otherwise the
    one that stays in place.
    """
    wh = WH.Warehouse(spark, root or WH.default_root(spark, source_dir))
    wh.provision()
    before = wh.current()
    orders = ST.stage_orders(read_order_lines(spark, source_dir))
    feed = stage_feed(read_feed_csv(spark, source_dir))
    build = wh.start_build(staged_lines=orders.rows.unionByName(_csv_lines(feed.rows)), known=wh.registers(before))
    returns = ST.stage_returns(read_returns(spark, source_dir))
    managers = ST.stage_managers(read_managers(spark, source_dir))
    for name, df in {"orders_quarantine": orders.quarantine, "orders_csv_quarantine": feed.quarantine,
                     "returns": returns.rows, "returns_quarantine": returns.quarantine,
                     "people": managers.rows, "people_quarantine": managers.quarantine}.items():
        wh.store(build.build_id, name, df)
    recon = WH.audit_and_store(wh, build)
    if wh.build_and_publish(build).passed or before is None:
        return recon
    return WH.reconciliation_of_build(wh, before)


# Streaming --------------------------------------------------------------------------------

def _stream_root(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{WH.default_root(spark, source_dir)}/streams/{name}-{WH.new_build_id()}"


def stream_order_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the delivered order lines; the accepted lines once all have arrived."""
    root = _stream_root(spark, source_dir, "orders")
    return SI.ingest_orders(spark, f"{source_dir}/order_lines.parquet", root)


def stream_csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the delivered CSV lines; the accepted rows once all files have arrived."""
    root = _stream_root(spark, source_dir, "csv")
    return SI.ingest_csv(spark, f"{source_dir}/order_feed_csv.parquet", root)


def stream_sales_by_shipping_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shipping-mode report kept current while the order lines stream in."""
    root = _stream_root(spark, source_dir, "shipping")
    SI.ingest_orders(spark, f"{source_dir}/order_lines.parquet", root,
                     totals=("shipping_totals",))
    return SI.shipping_report(SI.current_totals(spark, root, "shipping_totals"))


def stream_top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top-ten cities kept current while the order lines stream in."""
    root = _stream_root(spark, source_dir, "cities")
    SI.ingest_orders(spark, f"{source_dir}/order_lines.parquet", root,
                     totals=("city_totals",))
    return SI.top_cities_report(SI.current_totals(spark, root, "city_totals"))


def incremental_star_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge the clean lines into the star under ``root`` by months of loading.

    Merged months are skipped, so running it again changes nothing, and after a stop it goes on where it
    left off. Returns the customer dimension after the last merged month.
    """
    loader = INC.IncrementalLoader(spark, root or f"{WH.default_root(spark, source_dir)}/incremental")
    loader.load(star_build(spark, source_dir).clean)
    return loader.customer_dim()


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every name a customer has had, with the period in which orders carried it."""
    return H.customer_history(star_build(spark, source_dir).clean)


def conform_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean lines with one spelling per shipping mode, segment, place and customer name.

    The replaced values and the conformed lines are written beside the other staging tables.
    """
    return star_build(spark, source_dir).conformed


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, sales and profit by time, product and place with all subtotals."""
    return CU.sales_cube(star_build(spark, source_dir))


def returned_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders, returned orders, sales and returned sales per product category."""
    returns = ST.stage_returns(read_returns(spark, source_dir)).rows
    return R.returned_sales_by_category(star_build(spark, source_dir), returns)


def sales_by_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, sales and profit of each regional manager's region."""
    return R.sales_by_manager(star_build(spark, source_dir).clean, stage_managers(spark, source_dir))


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, sales and profit per month, with sales growth over the year before."""
    return R.sales_by_month(star_build(spark, source_dir))


def delivery_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order to shipping per shipping mode."""
    return R.delivery_times(star_build(spark, source_dir))


def fact_key_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines by customer, product, shipping mode and place, for the values of the first clean line."""
    return LK.lines_like_the_first(star_build(spark, source_dir))


def load_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact lines of returned orders beside the fact; damaged order ids are repaired.

    Notices that name no order are written to a quarantine.
    """
    return star_build(spark, source_dir).returned_lines(stage_returns(spark, source_dir)).rows


def customer_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How recently, how often and for how much every customer buys, each scored 1 to 5."""
    return SC.customer_scores(star_build(spark, source_dir))


def sales_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of each month as reported at its end and at the end of every later month."""
    return RS.sales_restatement(star_build(spark, source_dir).clean)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance."""
    return B.products_bought_together(star_build(spark, source_dir))


def profile_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs, distinct values, bounds and longest text of every delivered column."""
    return PR.profile_deliveries(read_order_lines(spark, source_dir), read_feed_csv(spark, source_dir),
                                 read_returns(spark, source_dir), read_managers(spark, source_dir))


def sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales of each category forecast for the coming year, and for the past one as a proof."""
    return FC.forecast(FC.category_months(star_build(spark, source_dir)))
