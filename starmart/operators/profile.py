"""Profiles of delivered columns, from which types, lengths and required columns can be set."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import contracts as C
from starmart.functions.text import trimmed_length
from starmart.sources.csv_feed import csv_staging_ctes, split_lines


def _as_text(col: Column, kind: T.DataType) -> Column:
    """A value written plainly: decimals with their full scale, timestamps in UTC with microseconds."""
    if isinstance(kind, T.DecimalType):
        return F.regexp_replace(F.format_number(col, kind.scale), ",", "")
    if isinstance(kind, T.TimestampType):
        micros = F.unix_micros(col)
        in_day = F.pmod(micros, F.lit(86_400_000_000))
        day = F.date_from_unix_date(((micros - in_day) / 86_400_000_000).cast("int"))
        part = lambda unit, size: (F.floor(in_day / unit) % size).cast("long")
        return F.when(col.isNotNull(), F.format_string(
            "%s %02d:%02d:%02d.%06d", day.cast("string"), part(3_600_000_000, 24), part(60_000_000, 60),
            part(1_000_000, 60), in_day % 1_000_000))
    return col.cast("string")


def profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, NULLs, exact distinct values, smallest and largest value, longest text.

    Sizes and bounds of all columns come from one aggregate without a shuffle of rows. For the distinct
    counts, each value of a column is shuffled once per task at most.
    """
    fields = table.schema.fields
    measures = []
    for i, f in enumerate(fields):
        longest = F.max(trimmed_length(F.col(f.name))) if isinstance(f.dataType, T.StringType) else F.lit(None)
        measures += [F.count(f.name).alias(f"n{i}"), F.min(f.name).alias(f"lo{i}"), F.max(f.name).alias(f"hi{i}"),
                     longest.cast("int").alias(f"len{i}")]
    sized = table.agg(F.count("*").alias("row_count"), *measures).select("row_count", F.inline(F.array(*[F.struct(
        F.lit(f.name).alias("column_name"), (F.col("row_count") - F.col(f"n{i}")).alias("null_count"),
        _as_text(F.col(f"lo{i}"), f.dataType).alias("min_value"), _as_text(F.col(f"hi{i}"), f.dataType).alias("max_value"),
        F.col(f"len{i}").alias("max_length")) for i, f in enumerate(fields)])))

    def exact(f: T.StructField) -> Column:
        return (F.unix_micros(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)).cast("string")

    values = table.select(F.inline(F.array(*[F.struct(F.lit(f.name).alias("column_name"), exact(f).alias("value"))
                                             for f in fields]))).where("value IS NOT NULL").distinct()
    distinct = values.groupBy("column_name").agg(F.count("*").alias("distinct_count"))
    return sized.join(distinct, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", "row_count", "null_count",
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"), "min_value", "max_value", "max_length")


def profile_deliveries(order_lines: DataFrame, feed: DataFrame, returns: DataFrame, managers: DataFrame) -> DataFrame:
    """Profiles of all delivered tables, repeated rows included.

    The CSV feed is profiled by the fields of its lines, all as text; lines without exactly the
    declared number of well-formed fields are left out.
    """
    fields = split_lines(feed, repeats=True).where("_shape_ok").select(
        *[F.col(f"_f{i}").alias(c) for i, c in enumerate(C.ORDER_COLUMNS)])
    tables = {"order_lines": order_lines, "order_feed_csv": fields, "order_returns": returns, "region_managers": managers}
    return reduce(DataFrame.unionByName, [profile(table, name) for name, table in tables.items()])


def _profile_sql(table: str, source: str, schema: T.StructType) -> str:
    rows = []
    for f in schema.fields:
        c, text = f.name, isinstance(f.dataType, T.StringType)
        shown = f"strftime({{}}({c}), '%Y-%m-%d %H:%M:%S.%f')" if isinstance(f.dataType, T.TimestampType) else f"CAST({{}}({c}) AS VARCHAR)"
        rows.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                    f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count, "
                    f"{shown.format('min')} AS min_value, {shown.format('max')} AS max_value, "
                    f"CAST({f'max(length(rtrim({c}, chr(32))))' if text else 'NULL'} AS INTEGER) AS max_length FROM {source}")
    return "\nUNION ALL ".join(rows)


# Reference SQL (DuckDB): one aggregate per column.
PROFILE_DELIVERIES_SQL = (
    "WITH " + csv_staging_ctes().replace("SELECT DISTINCT file_name, line_no, line_text", "SELECT file_name, line_no, line_text", 1)
    + ",\nfields AS (SELECT " + ", ".join(f"raw_fields[{i + 1}] AS {c}" for i, c in enumerate(C.ORDER_COLUMNS))
    + f" FROM split WHERE array_to_string(pieces, '') = ',' || line_text AND len(raw_fields) = {len(C.ORDER_COLUMNS)})\n"
    + "\nUNION ALL ".join([
        _profile_sql("order_lines", "order_lines", C.DELIVERED_ORDER_LINES),
        _profile_sql("order_feed_csv", "fields", T.StructType([T.StructField(c, T.StringType()) for c in C.ORDER_COLUMNS])),
        _profile_sql("order_returns", "order_returns", C.DELIVERED_RETURNS),
        _profile_sql("region_managers", "region_managers", C.DELIVERED_MANAGERS)]))
