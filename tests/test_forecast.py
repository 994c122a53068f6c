"""Sales forecasts: known growth and seasons, short history, and a year held back from real lines."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.operators import forecast as FC
from starmart.operators.staging import stage_orders
from starmart.sources.tables import read_order_lines


def _months(spark, rows):
    return spark.createDataFrame(rows, "category string, month int, sales decimal(38,4)")


def test_steady_growth_and_seasons_are_continued(spark):
    # Made-up sales that double each year, with a strong December.
    sales = lambda m: Decimal((5 if m % 12 == 11 else 1) * 2 ** (m // 12 - 2020))
    rows = [(c, m, k * sales(m)) for c, k in (("a", 1), ("b", 3)) for m in range(2020 * 12, 2024 * 12)]
    got = FC.forecast(_months(spark, rows)).collect()
    assert len(got) == 2 * 24
    for r in got:
        m = r["month"].year * 12 + r["month"].month - 1
        k = 1 if r["category"] == "a" else 3
        assert abs(r["forecast_sales"] - k * sales(m)) < Decimal("0.001")
        assert r["baseline_sales"] == k * sales(m - 12)
        assert r["actual_sales"] == (k * sales(m) if r["month"].year == 2023 else None)


def test_short_history_and_missing_months(spark):
    assert FC.forecast(_months(spark, [("a", m, Decimal(1)) for m in range(100, 123)])).isEmpty()
    assert FC.forecast(_months(spark, [])).isEmpty()
    got = FC.forecast(_months(spark, [("a", 24240, Decimal(1)), ("b", 24263, Decimal(2))])).collect()
    assert len(got) == 48 and all(r["forecast_sales"] is not None and r["baseline_sales"] is not None for r in got)
    assert {r["actual_sales"] for r in got if r["month"] < dt.date(2021, 12, 1)} == {Decimal(0)}


def test_better_than_last_year_on_held_back_months(spark, data_root):
    lines = stage_orders(read_order_lines(spark, str(data_root / "sf0.01"))).rows
    months = lines.groupBy("category", (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month")).agg(
        F.sum("sales").cast("decimal(38,4)").alias("sales"))
    found = FC.forecast(months)
    past = found.where("actual_sales IS NOT NULL").agg(
        F.sum(F.abs(F.col("forecast_sales") - F.col("actual_sales"))), F.sum(F.abs(F.col("baseline_sales") - F.col("actual_sales")))).first()
    assert past[0] <= past[1]
    assert found.exceptAll(FC.forecast(months)).isEmpty()
