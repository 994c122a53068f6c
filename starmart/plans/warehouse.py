"""The warehouse: write builds, check them, publish them with one switch, and go back.

Layout under a root folder::

    stg/<table>/build=<build_id>/     staged lines, quarantines, removed and clean lines
    dw/<table>/build=<build_id>/      the six star tables
    keys/<table>/build=<build_id>/    members and keys known so far, where a build extends them
    audit/<result>/build=<build_id>/  audit and reconciliation of a build
    published/<id>/                   one small Parquet row for each publication

A build writes each of its tables once, into folders of its own. Publishing adds one row that
names the build, then replaces the view ``dw.current_build``. All other views of the ``stg`` and
``dw`` layers read the build named there, so one statement switches them together and a reader
sees the tables of one build only. A run stopped at any point leaves the previous or the new build
published as a whole, and at most an unpublished one. Nothing is overwritten or deleted:
going back to an earlier build is another publication. Old builds can be removed with storage tools
once no reader uses them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart import contracts as C
from starmart.operators import constraints as K
from starmart.operators import quality as Q
from starmart.operators.cleanse import CLEAN_LINES_SQL
from starmart.operators.dimensions import KEYED
from starmart.operators.staging import STAGED_LINES_SQL
from starmart.plans.star import Star, StarBuild
from starmart.plans.views import REPORT_VIEWS
from starmart.session import warehouse_dir
from starmart.sources import storage as IO
from starmart.sources.csv_feed import csv_staging_ctes

LAYERS = ("stg", "dw")
POINTER = "dw.current_build"


def default_root(spark: SparkSession, source_dir: str) -> str:
    """A warehouse root inside Spark's warehouse folder, one per source folder."""
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return f"{warehouse_dir(spark).rstrip('/')}/starmart/{tag}"


def new_build_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass
class CheckResult:
    """Outcome of the pre-publication checks of one build."""

    passed: bool
    orphans: DataFrame
    duplicates: DataFrame


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "") + "'"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Builds -------------------------------------------------------------------------------

    def table_path(self, build_id: str, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}/build={build_id}"

    def start_build(self, lines: DataFrame | None = None, staged_lines: DataFrame | None = None,
                    known: dict[str, DataFrame] | None = None) -> StarBuild:
        """A new star load whose tables are written into this warehouse as they are computed."""
        build_id = new_build_id()
        build = StarBuild(lines, staged_lines, lambda layer, table: self.table_path(build_id, layer, table), known)
        build.build_id = build_id
        return build

    def store(self, build_id: str, name: str, df: DataFrame, layer: str = "stg") -> DataFrame:
        """Write a further table of a build."""
        return IO.written(df, self.table_path(build_id, layer, name))

    def read_star(self, build_id: str) -> Star:
        tables = {t: self.spark.read.parquet(self.table_path(build_id, "dw", t))
                  for t in C.STAR_TABLES if t != "sales_fact"}
        tables["sales_fact"] = IO.read_fact(self.spark, self.table_path(build_id, "dw", "sales_fact"))
        return Star(**tables)

    def registers(self, build_id: str | None) -> dict[str, DataFrame]:
        """Members and keys known after a build, for the next one to extend."""
        out = {}
        for name in KEYED if build_id else ():
            try:
                out[name] = self.spark.read.parquet(self.table_path(build_id, "keys", name))
            except AnalysisException:  # the first build's dimensions are its register
                out[name] = self.spark.read.parquet(self.table_path(build_id, "dw", name))
        return out

    def check(self, star: Star) -> CheckResult:
        """Primary, unique and foreign keys of a written star."""
        primary = [("sales_fact", "sales_id"), ("shipping_dim", "ship_id"), ("customer_dim", "cust_id"),
                   ("geo_dim", "geo_id"), ("product_dim", "prod_id"), ("calendar_dim", "dateid")]
        duplicates = K.check_unique(star)
        for table, key in primary:
            duplicates = duplicates.unionByName(
                K.repeated_keys(getattr(star, table), key).select(
                    F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                    "occurrences"))
        orphans, unique = IO.side_by_side(lambda: IO.stored(K.orphans(star).coalesce(1), "orphans"), duplicates.isEmpty)
        return CheckResult(unique and orphans.where("orphaned_records != 0").isEmpty(), orphans, duplicates)

    # Publication --------------------------------------------------------------------------

    def _publications(self) -> list[str]:
        """Published builds, oldest publication first (one small row each)."""
        try:
            marks = self.spark.read.schema("build_id string, published_at timestamp").parquet(f"{self.root}/published/*")
        except AnalysisException:
            return []
        return [r["build_id"] for r in marks.orderBy("published_at").collect()]

    def current(self) -> str | None:
        """The latest published build, or None before the first publication."""
        return (self._publications() or [None])[-1]

    def publish(self, build_id: str) -> None:
        """Make a build the one that all readers see."""
        marker = self.spark.createDataFrame(
            [(build_id, dt.datetime.now(dt.timezone.utc))], "build_id string, published_at timestamp")
        IO.write_new(marker.coalesce(1), f"{self.root}/published/{uuid.uuid4().hex}")
        self.point_views(build_id)

    def build_and_publish(self, build: StarBuild) -> CheckResult:
        """Write all tables of a build, check its keys, and publish it only when they are right."""
        star = build.star
        _, result = IO.side_by_side(lambda: build.rejects, lambda: self.check(star))
        if result.passed:
            self.publish(build.build_id)
        return result

    def roll_back(self) -> str:
        """Publish the build again that was published before the current one; return its id."""
        seen = self._publications()
        earlier = seen[:seen.index(seen[-1])] if seen else []
        if not earlier:
            raise RuntimeError("no earlier build to go back to")
        self.publish(earlier[-1])
        return earlier[-1]

    # Catalog ------------------------------------------------------------------------------

    def provision(self) -> None:
        """Create the ``stg`` and ``dw`` layers if they do not exist."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} "
                           f"COMMENT '{layer} layer of the sales warehouse'")

    def _shown_root(self) -> str | None:
        """The warehouse that the catalog's views read, if there are any."""
        try:
            return self.spark.table(POINTER).first()["root"]
        except AnalysisException:
            return None

    def point_views(self, build_id: str) -> None:
        """Let the catalog's views read one build: a single replaced view once they exist."""
        self.provision()
        known = self._shown_root() == self.root
        self.spark.sql(f"CREATE OR REPLACE VIEW {POINTER} COMMENT 'The build that all tables and views show' AS "
                       f"SELECT {_quoted(build_id)} AS build_id, {_quoted(self.root)} AS root")
        for name, schema in C.TABLE_SCHEMAS.items():
            if known and self.spark.catalog.tableExists(name):
                continue
            layer, table = name.split(".")
            path = f"{self.root}/{layer}/{table}"
            try:
                self.spark.read.parquet(path)
            except AnalysisException:  # not every load delivers every staging table
                self.spark.sql(f"DROP VIEW IF EXISTS {name}")
                continue
            self._create_view(name, schema.names, f"SELECT {', '.join(schema.names)} FROM parquet.`{path}` "
                                                  f"WHERE build = (SELECT build_id FROM {POINTER})")
        for name, sql in REPORT_VIEWS.items():
            if not (known and self.spark.catalog.tableExists(name)):
                self._create_view(name, self.spark.sql(sql).columns, sql)

    def _create_view(self, name: str, columns: list[str], sql: str) -> None:
        described = ", ".join(f"{c} COMMENT {_quoted(C.COLUMN_DESCRIPTIONS[c])}" for c in columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} ({described}) COMMENT {_quoted(C.DESCRIPTIONS[name])} AS {sql}")

    def data_dictionary(self) -> DataFrame:
        """Published tables and views with their columns, types and descriptions.

        Everything is read back from the catalog: ``object_name, object_type, column_name, position,
        data_type, description``, first one row for the object itself with position 0.
        """
        rows = []
        for layer in LAYERS:
            for found in self.spark.catalog.listTables(layer) if self.spark.catalog.databaseExists(layer) else []:
                name = f"{layer}.{found.name}"
                if name not in C.DESCRIPTIONS:
                    continue
                kind = "table" if name in C.TABLE_SCHEMAS else "view"
                rows.append((name, kind, None, 0, None, found.description))
                rows += [(name, kind, c.name, i, c.dataType, c.description)
                         for i, c in enumerate(self.spark.catalog.listColumns(name), 1)]
        return self.spark.createDataFrame(rows, "object_name string, object_type string, column_name string, "
                                                "position int, data_type string, description string")


def _counts(frames: dict[str, DataFrame], label: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [df.agg(F.count("*").alias("record_count"))
                                          .select(F.lit(name).alias(label), "record_count")
                                          for name, df in frames.items()])


def star_counts(star: Star) -> DataFrame:
    """``(table_name, record_count)`` of the six star tables."""
    return _counts({f"dw.{name}": table for name, table in star.tables().items()}, "table_name")


def view_counts(spark: SparkSession) -> DataFrame:
    """``(view_name, record_count)`` of the four published report views."""
    return _counts({name: spark.table(name) for name in REPORT_VIEWS}, "view_name")


def published_totals(wh: Warehouse, step: int) -> DataFrame:
    """``step, object_name, record_count, total_sales`` of every published star table and report view.

    The rows are read now, through their published names, and stored.
    """
    frames = []
    for name in [*(f"dw.{t}" for t in C.STAR_TABLES), *REPORT_VIEWS]:
        table = wh.spark.table(name)
        sales = next((c for c in ("sales", "total_sales") if c in table.columns), None)
        total = F.sum(F.col(sales).cast(C.SALES_TOTAL_TYPE)) if sales else F.lit(None)
        frames.append(table.agg(F.count("*").alias("record_count"), total.cast(C.SALES_TOTAL_TYPE).alias("total_sales"))
                      .select(F.lit(step).alias("step"), F.lit(name).alias("object_name"), "record_count", "total_sales"))
    return IO.stored(reduce(DataFrame.unionByName, frames).coalesce(1), "published-totals")


def audit_and_store(wh: Warehouse, build: StarBuild) -> DataFrame:
    """Run the audit over a build, store it next to the build, return the reconciliation."""
    wh.store(build.build_id, "suite", Q.audit_suite(build), "audit")
    return wh.store(build.build_id, "reconciliation", Q.reconciliation_of(build), "audit")


def reconciliation_of_build(wh: Warehouse, build_id: str) -> DataFrame:
    return wh.spark.read.parquet(wh.table_path(build_id, "audit", "reconciliation"))


# Reference SQL (DuckDB) for the published counts.
_DIM_ROWS = {
    "dw.shipping_dim": "SELECT DISTINCT ship_mode FROM clean",
    "dw.customer_dim": "SELECT DISTINCT customer_id FROM clean",
    "dw.geo_dim": "SELECT DISTINCT country, city, state, postal_code FROM clean",
    "dw.product_dim": "SELECT DISTINCT product_id, product_name, category, subcategory, segment FROM clean",
}

BUILD_STAR_SQL = CLEAN_LINES_SQL + ",\nbounds AS (SELECT least(min(order_date), min(ship_date)) AS lo, " \
    "greatest(max(order_date), max(ship_date)) AS hi FROM clean)\n" + "\nUNION ALL ".join(
        [f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS record_count FROM ({q})"
         for t, q in _DIM_ROWS.items()]
        + ["SELECT 'dw.calendar_dim', CAST(hi - lo + 1 AS BIGINT) FROM bounds",
           "SELECT 'dw.sales_fact', CAST(count(*) AS BIGINT) FROM clean"])

PUBLISH_REPORT_VIEWS_SQL = CLEAN_LINES_SQL + """
SELECT 'dw.customers_summary' AS view_name, CAST(count(*) AS BIGINT) AS record_count
FROM (SELECT DISTINCT customer_id, city, state, country FROM clean)
UNION ALL SELECT 'dw.v_customers_summary', count(*)
FROM (SELECT DISTINCT customer_id, city, state, country FROM clean)
UNION ALL SELECT 'dw.v_sales_by_category', count(DISTINCT category) FROM clean
UNION ALL SELECT 'dw.v_sales_by_geography', count(*) FROM (SELECT DISTINCT country, state, city FROM clean)"""


def _both_sources_sql() -> str:
    """CTEs of the clean lines staged from delivered lines and from CSV files."""
    orders = STAGED_LINES_SQL.replace("staged AS (SELECT", "staged_orders AS (SELECT", 1)
    both = (f",\nstaged AS (SELECT * FROM staged_orders UNION ALL "
            f"SELECT {', '.join(C.ORDER_COLUMNS)}, CAST(NULL AS TIMESTAMPTZ) AS loaded_at FROM csv_accepted)")
    return orders + ",\n" + csv_staging_ctes("csv_") + both + CLEAN_LINES_SQL[len(STAGED_LINES_SQL):]


# Reference SQL (DuckDB): reconciliation of a build staged from both order sources.
WAREHOUSE_REFRESH_SQL = _both_sources_sql() + Q.RECONCILIATION_SQL[len(CLEAN_LINES_SQL):]


def _kept_keys_sql(name: str, columns: str, key: str) -> str:
    """CTE of a dimension whose old members keep their keys and whose new ones count on."""
    order = ", ".join(f"{c} NULLS FIRST" for c in columns.split(", "))
    return f""",
{name}_old AS (SELECT *, row_number() OVER (ORDER BY {order}) AS {key} FROM (SELECT DISTINCT {columns} FROM old_clean)),
{name}_new AS (SELECT DISTINCT {columns} FROM new_clean EXCEPT SELECT {columns} FROM {name}_old),
{name} AS (SELECT * FROM {name}_old UNION ALL
  SELECT *, row_number() OVER (ORDER BY {order}) + (SELECT coalesce(max({key}), 0) FROM {name}_old) FROM {name}_new)"""


# Reference SQL (DuckDB): the fact of both order sources with the keys of the star of delivered lines.
STAR_REBUILD_SQL = (
    f"WITH old_clean AS ({CLEAN_LINES_SQL} SELECT * FROM clean),\nnew_clean AS ({_both_sources_sql()} SELECT * FROM clean)"
    + _kept_keys_sql("ship", "ship_mode", "ship_id") + _kept_keys_sql("cust", "customer_id", "cust_id")
    + _kept_keys_sql("geo", "country, city, state, postal_code", "geo_id")
    + _kept_keys_sql("prod", "product_id, product_name, category, subcategory, segment", "prod_id") + """
SELECT l.row_id AS sales_id, cust_id, CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS order_date_id,
       CAST(strftime(ship_date, '%Y%m%d') AS INTEGER) AS ship_date_id, prod_id, ship_id, geo_id,
       order_id, sales, profit, quantity, discount
FROM new_clean l JOIN ship USING (ship_mode) JOIN cust USING (customer_id)
JOIN geo ON l.country = geo.country AND l.city = geo.city AND l.state = geo.state
        AND l.postal_code IS NOT DISTINCT FROM geo.postal_code
JOIN prod USING (product_id, product_name, category, subcategory, segment)""")
