"""Streaming ingestion: multi-batch results equal the batch load, and restarts lose nothing."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starmart import contracts as C
from starmart.operators.cleanse import CLEANSE_ORDERS_SQL
from starmart.operators.staging import stage_orders
from starmart.operators.reports import SALES_BY_SHIPPING_MODE_SQL, TOP_CITIES_BY_AVG_PROFIT_SQL
from starmart.sources.csv_feed import STAGE_ORDERS_CSV_SQL
from starmart.streaming import ingest as SI
from tests.oracle import assert_matches


def land_by_quarter(folder: str, landing, parts: slice = slice(None)) -> list[str]:
    """Write order_lines as one file per load quarter, oldest first, into ``landing``."""
    table = pq.read_table(f"{folder}/order_lines.parquet")
    ts = table.column("loaded_at")
    quarter = pc.add(pc.multiply(pc.year(ts), 10), pc.quarter(ts))
    keys = sorted(set(quarter.to_pylist()))[parts]
    landing.mkdir(exist_ok=True)
    names = []
    for k in keys:
        name = landing / f"lines_{k}.parquet"
        pq.write_table(table.filter(pc.equal(quarter, pa.scalar(k, quarter.type))), name)
        names.append(str(name))
    return names


def test_multi_batch_equals_batch_cleanse(spark, odd_dir, tmp_path):
    landing = tmp_path / "landing"
    land_by_quarter(odd_dir, landing)
    root = str(tmp_path / "state")
    accepted = SI.ingest_orders(spark, str(landing), root, max_files_per_trigger=3,
                                totals=("shipping_totals", "city_totals"))
    assert SI.BatchLedger(spark, root).last_committed() > 2
    assert_matches(accepted, odd_dir, CLEANSE_ORDERS_SQL)
    assert_matches(SI.shipping_report(SI.current_totals(spark, root, "shipping_totals")), odd_dir,
                   SALES_BY_SHIPPING_MODE_SQL, ordered=True)
    assert_matches(SI.top_cities_report(SI.current_totals(spark, root, "city_totals")), odd_dir,
                   TOP_CITIES_BY_AVG_PROFIT_SQL, ordered=True)


def test_stop_and_resume(spark, odd_dir, tmp_path):
    landing = tmp_path / "landing"
    root = str(tmp_path / "state")
    land_by_quarter(odd_dir, landing, slice(0, 12))
    SI.ingest_orders(spark, str(landing), root, max_files_per_trigger=4)
    first = SI.BatchLedger(spark, root).last_committed()
    land_by_quarter(odd_dir, landing, slice(12, None))
    accepted = SI.ingest_orders(spark, str(landing), root, max_files_per_trigger=4)
    assert SI.BatchLedger(spark, root).last_committed() > first
    assert_matches(accepted, odd_dir, CLEANSE_ORDERS_SQL)


def test_redelivered_batch_is_skipped(spark, small_dir, tmp_path):
    root = str(tmp_path / "state")
    handler = SI.OrderStreamIngest(spark, root)
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    handler(lines, 0)
    handler(lines, 0)
    handler(lines, 1)
    accepted = handler.ledger.read("accepted", SI.ACCEPTED_SCHEMA)
    assert_matches(accepted, small_dir, CLEANSE_ORDERS_SQL)


def test_uncommitted_attempt_is_ignored(spark, small_dir, tmp_path):
    root = str(tmp_path / "state")
    ledger = SI.BatchLedger(spark, root)
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    ledger.write("accepted", 0, "abandoned", stage_orders(lines).rows.limit(5))
    SI.OrderStreamIngest(spark, root)(lines, 0)
    assert_matches(ledger.read("accepted", SI.ACCEPTED_SCHEMA), small_dir, CLEANSE_ORDERS_SQL)


def test_a_batch_reads_the_months_of_its_lines_only(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    handler = SI.OrderStreamIngest(spark, str(tmp_path / "state"))
    handler(lines, 0)
    months = sorted(int(p.name.split("=")[1]) for p in (tmp_path / "state" / "memory").glob("order_month=*"))
    plan = handler.ledger.remembered(months[:2])._jdf.queryExecution().executedPlan().toString()
    scan = next(x for x in plan.splitlines() if "order_month" in x and "PartitionFilters" in x)
    assert f"IN ({months[0]},{months[1]})" in scan.split("PartitionFilters")[1]
    assert handler.ledger.remembered(months).count() == lines.select("row_id").distinct().count()


def test_repeats_and_replays_of_earlier_batches(spark, small_dir, tmp_path):
    handler = SI.OrderStreamIngest(spark, str(tmp_path / "state"))
    line = stage_orders(spark.read.parquet(f"{small_dir}/order_lines.parquet")).rows.limit(1)
    row = line.collect()[0].asDict()
    make = lambda *ids, **changes: spark.createDataFrame([row | changes | {"row_id": i} for i in ids], C.DELIVERED_ORDER_LINES)
    handler(make(10), 0)
    handler(make(5), 1)                                      # a replay, although its id is lower
    handler(make(10, 5, 20).unionByName(make(30, 31, postal_code=None)), 2)
    handler(make(40, postal_code=None), 3)
    read = lambda table, schema: sorted(tuple(r) for r in handler.ledger.read(table, schema).collect())
    assert [r[0] for r in read("accepted", SI.ACCEPTED_SCHEMA)] == [10, 30]
    assert [r[:2] for r in read("removed", "row_id bigint, kept_row_id bigint, reason string")] == [(5, 10), (20, 10), (31, 30), (40, 30)]


@pytest.mark.parametrize("files_per_batch", [1, 7])
def test_csv_stream(spark, odd_dir, tmp_path, files_per_batch):
    table = pq.read_table(f"{odd_dir}/order_feed_csv.parquet")
    names = sorted(set(table.column("file_name").to_pylist()))
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, name in enumerate(names):
        pq.write_table(table.filter(pc.equal(table.column("file_name"), name)),
                       landing / f"part_{i:05d}.parquet")
    root = str(tmp_path / "state")
    accepted = SI.ingest_csv(spark, str(landing), root, max_files_per_trigger=files_per_batch)
    assert_matches(accepted, odd_dir, STAGE_ORDERS_CSV_SQL)


def test_a_stream_reads_its_own_table_only(spark, tmp_path):
    lines = [("a.csv", 2, "one"), ("a.csv", 3, "two")]
    for name, rows in (("lines.parquet", lines[:1]), ("lines.parquet.old", lines[1:])):
        spark.createDataFrame(rows, C.DELIVERED_CSV_LINES).write.parquet(str(tmp_path / name))
    seen = []
    SI.run_stream(spark, str(tmp_path / "lines.parquet"), C.DELIVERED_CSV_LINES,
                  lambda batch, _: seen.extend(r["line_text"] for r in batch.collect()), str(tmp_path / "progress"))
    assert seen == ["one"]
