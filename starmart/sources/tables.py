"""Readers for the delivered input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import contracts as C


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered order lines (``order_lines``): one row per line, exact repeats possible."""
    return spark.read.schema(C.DELIVERED_ORDER_LINES).parquet(_path(folder, "order_lines"))


def read_feed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of delivered CSV files (``order_feed_csv``)."""
    return spark.read.schema(C.DELIVERED_CSV_LINES).parquet(_path(folder, "order_feed_csv"))


def read_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return notices (``order_returns``)."""
    return spark.read.schema(C.DELIVERED_RETURNS).parquet(_path(folder, "order_returns"))


def read_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Regional managers (``region_managers``)."""
    return spark.read.schema(C.DELIVERED_MANAGERS).parquet(_path(folder, "region_managers"))
