"""Writers: star tables laid out for their lookups, and CSV exports of reports.

Nothing here overwrites or deletes: every write goes to a new folder and fails if the
folder exists, so a retried or restarted job never removes what another run wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart.session import scratch_path

# Lookup columns of each dimension: files are ordered by them so Parquet row-group
# statistics let a lookup skip everything else.
DIMENSION_ORDER = {
    "shipping_dim": ["shipping_mode"],
    "customer_dim": ["customer_id"],
    "geo_dim": ["postal_code", "country", "city", "state"],
    "product_dim": ["product_id"],
    "calendar_dim": ["dateid"],
}

ORDER_YEAR = "order_year"

# How a fact is laid out for lookups by key. Rows are ordered by the keys with few members, so that
# each lies in neighbouring row groups. The lines of one customer or product are few among
# all row groups, and a Bloom filter tells a reader which of these to open.
ORDERING_KEYS = ["ship_id", "geo_id"]
FILTERED_KEYS = ["cust_id", "prod_id"]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new shared scratch folder and read it back.

    This cuts the lineage, so a lost executor costs no recomputation of earlier steps.
    Later reads take only the columns they need, and the planner knows the table's size
    when it chooses joins.
    """
    return written(df, scratch_path(df.sparkSession, purpose))


def side_by_side(*steps: Callable) -> list:
    """Results of steps that do not need each other; a small table's tasks leave room for the others'."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [running.result() for running in [pool.submit(step) for step in steps]]


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a folder that must not exist yet, and read it back."""
    write_new(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet to a folder that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_dimension(df: DataFrame, path: str, name: str) -> None:
    """A dimension in files that each cover a contiguous, sorted range of its lookup columns."""
    order = [F.col(c).asc_nulls_first() for c in DIMENSION_ORDER[name]]
    write_new(df.repartitionByRange(*order).sortWithinPartitions(*order), path)


def write_clustered_fact(fact: DataFrame, path: str) -> None:
    """The fact partitioned by order year and sorted by ``order_date_id`` inside each file.

    Range partitioning on date and line id gives every task a contiguous, similarly sized
    slice, so that neither a busy year nor a busy day becomes one huge task, and each task
    writes sorted files into at most a few year folders. A date-range read then prunes
    other years by folder and other dates by row-group statistics.
    """
    clustered = (fact.withColumn(ORDER_YEAR, (F.col("order_date_id") / 10000).cast("int"))
                 .repartitionByRange("order_date_id", "sales_id")
                 .sortWithinPartitions(ORDER_YEAR, "order_date_id"))
    write_new(clustered, path, partition_by=[ORDER_YEAR])


def write_keyed_fact(fact: DataFrame, path: str) -> None:
    """The fact laid out for reads by shipping mode, place, customer or product.

    The line id takes part in the ranges, so that a frequent shipping mode fills many tasks.
    """
    writer = (fact.repartitionByRange(*ORDERING_KEYS, "sales_id").sortWithinPartitions(*ORDERING_KEYS, "cust_id")
              .write.mode("errorifexists").option("parquet.bloom.filter.adaptive.enabled", "true"))
    for key in FILTERED_KEYS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true")
    writer.parquet(path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """A fact written by :func:`write_clustered_fact`, with the contract's columns."""
    return spark.read.parquet(path).select(*[f.name for f in C.SALES_FACT.fields])


def read_fact_range(spark: SparkSession, path: str, first_day: int, last_day: int) -> DataFrame:
    """Fact rows with ``first_day <= order_date_id <= last_day`` (``yyyymmdd`` keys)."""
    df = spark.read.parquet(path)
    years = F.col(ORDER_YEAR).between(first_day // 10000, last_day // 10000)
    days = F.col("order_date_id").between(first_day, last_day)
    return df.where(years & days).select(*[f.name for f in C.SALES_FACT.fields])


def csv_field(col: Column) -> Column:
    """A value as a CSV field: plain text, quoted with doubled quotes only when it must be."""
    text = col.cast("string")
    needs_quotes = text.contains(",") | text.contains('"')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def csv_lines(report: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``(report, line_no, line_text)``: a quoted header, then one line per row in ``order``.

    For reports with a bounded number of rows (a top-k or one row per shipping mode); the
    line numbers come from one ordered window over those rows.
    """
    header = ",".join('"' + c.replace('"', '""') + '"' for c in report.columns)
    body = report.select(
        (F.row_number().over(Window.orderBy(*order)) + 1).cast("int").alias("line_no"),
        F.concat_ws(",", *[csv_field(F.col(c)) for c in report.columns]).alias("line_text"))
    head = report.sparkSession.createDataFrame([(1, header)], "line_no int, line_text string")
    return head.unionByName(body).select(F.lit(name).alias("report"), "line_no", "line_text")


def write_csv_lines(lines: DataFrame, path: str) -> None:
    """Write lines, in ``line_no`` order, as one text file in a new folder."""
    lines.orderBy("line_no").select("line_text").coalesce(1).write.mode("errorifexists").text(path)


def _csv_field_sql(col: str) -> str:
    v = f"CAST({col} AS VARCHAR)"
    return (f"CASE WHEN {v} IS NULL THEN '' WHEN contains({v}, ',') OR contains({v}, '\"') "
            f"THEN '\"' || replace({v}, '\"', '\"\"') || '\"' ELSE {v} END")


def csv_lines_sql(report: str, sql: str, columns: list[str], order: str) -> str:
    """Reference SQL (DuckDB) of :func:`csv_lines` for a report given as SQL."""
    header = ",".join(f'"{c}"' for c in columns)
    body = " || ',' || ".join(_csv_field_sql(c) for c in columns)
    return (f"SELECT '{report}' AS report, CAST(1 AS INTEGER) AS line_no, '{header}' AS line_text\n"
            f"UNION ALL SELECT '{report}', CAST(row_number() OVER (ORDER BY {order}) + 1 AS INTEGER), "
            f"{body} FROM ({sql}) AS r")
