"""Cases that once went wrong: long fields, wide numbers, folders of part files, tiny differences."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart import jobs
from starmart.operators.quality import reconciliation
from starmart.plans.warehouse import Warehouse
from starmart.sources.csv_feed import stage_feed
from starmart.sources.tables import read_feed_csv, read_order_lines

# Made-up CSV line for the test, fields in staging order.
FIELDS = ["1", "AB-2020-000001", "2020-01-01", "2020-01-02", "Standard", "AA000001", "Ann", "Business", "Westmark",
          "Olk", "Normar", "01000", "East", "STA-LA-00000001", "Stationery", "Labels", "Label", "1.5", "1", "0.1", "0.5"]


def _reason(spark, **changes):
    fields = dict(zip(C.ORDER_COLUMNS, FIELDS)) | changes
    line = ",".join(fields[c] for c in C.ORDER_COLUMNS)
    staged = stage_feed(spark.createDataFrame([("f.csv", 2, line)], "file_name string, line_no int, line_text string"))
    found = staged.quarantine.collect()
    assert staged.rows.count() + len(found) == 1
    return found[0]["reason"] if found else None


@pytest.mark.parametrize("changes, reason", [
    ({}, None),
    ({"customer_name": '"' + "x" * 50_000 + '"'}, "text_length"),
    ({"discount": "123.45"}, "numeric_range"),
    ({"row_id": ""}, "not_null"),
])
def test_quarantine_reasons(spark, changes, reason):
    assert _reason(spark, **changes) == reason


def test_difference_in_the_last_place_fails(spark):
    def totals(profit, **names):
        row = {"total_records": 1, "total_sales": Decimal(1), "total_profit": Decimal(profit),
               "total_sales_view": Decimal(1), "total_profit_view": Decimal(profit), "total_orders_all_methods": 1,
               "total_sales_all_methods": Decimal(1), "overall_total_profit": Decimal(profit)}
        return spark.createDataFrame([row], ", ".join(
            f"{k} {'long' if isinstance(v, int) else 'decimal(38,16)'}" for k, v in row.items()))

    same, other = totals("0.0000000000000001"), totals("0.0000000000000005")
    rows = {(r["comparison"], r["metric"]): r for r in reconciliation(same, other, other, other, other).collect()}
    found = rows["staging_vs_fact", "profit"]
    assert not found["passed"] and found["difference"] == Decimal("0.0000000000000004")
    assert rows["staging_vs_fact", "sales"]["passed"]


def test_streams_read_folders_of_part_files(spark, small_dir, tmp_path):
    read_order_lines(spark, small_dir).repartition(3).write.parquet(str(tmp_path / "order_lines.parquet"))
    read_feed_csv(spark, small_dir).repartition(3).write.parquet(str(tmp_path / "order_feed_csv.parquet"))
    for job in (jobs.stream_order_ingest, jobs.stream_csv_ingest):
        columns = ["row_id", "order_id"]
        one = job(spark, small_dir).select(*columns)
        many = job(spark, str(tmp_path)).select(*columns)
        assert one.count() > 0
        assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_publishers_at_work_together(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Warehouse, "point_views", lambda self, build_id: None)
    wh = Warehouse(spark, str(tmp_path))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: wh.publish(f"build-{i}"), range(12)))
    assert spark.read.parquet(f"{tmp_path}/published/*").count() == 12
    assert wh.current() is not None


def test_reports_read_only_their_columns(spark, small_dir):
    plan = jobs.dq_negative_profit(spark, small_dir)._jdf.queryExecution().toString()
    scan = [x for x in plan.splitlines() if "ReadSchema" in x][-1]
    assert "profit" in scan and "product_name" not in scan
