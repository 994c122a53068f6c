"""Written, checked and published builds: counts, views, layout, exports and refresh laws."""

import csv
import glob
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart import jobs
from starmart.operators import fact as FT
from starmart.operators import reports as R
from starmart.plans import star as STAR
from starmart.plans import warehouse as WH
from tests.oracle import assert_matches


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path / "warehouse")


def test_build_star_counts_and_publication(spark, small_dir, root):
    counts = jobs.build_star(spark, small_dir, root=root)
    assert_matches(counts, small_dir, WH.BUILD_STAR_SQL)
    wh = WH.Warehouse(spark, root)
    first = wh.current()
    assert first is not None
    again = jobs.build_star(spark, small_dir, root=root)
    assert sorted(counts.collect()) == sorted(again.collect())
    second = wh.current()
    assert second != first
    a = wh.read_star(first).sales_fact.collect()
    b = wh.read_star(second).sales_fact.collect()
    assert sorted(a) == sorted(b)


def test_publish_report_views(spark, small_dir, root):
    counts = jobs.publish_report_views(spark, small_dir, root=root)
    assert_matches(counts, small_dir, WH.PUBLISH_REPORT_VIEWS_SQL)
    assert_matches(spark.table("dw.v_sales_by_category"), small_dir, R.SALES_BY_CATEGORY_SQL)
    assert_matches(spark.table("dw.customers_summary"), small_dir, R.CUSTOMERS_SUMMARY_SQL)


def test_clustered_lookup_equals_filter(spark, odd_dir, root):
    got = jobs.fact_clustered_lookup(spark, odd_dir, root=root)
    assert_matches(got, odd_dir, FT.FACT_CLUSTERED_LOOKUP_SQL)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "order_year" in plan and "PartitionFilters" in plan


def test_export_round_trip(spark, small_dir, root):
    lines = jobs.export_report_csv(spark, small_dir, root=root)
    files = sorted(glob.glob(f"{root}/exports/*/shipping/part-*"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        text = fh.read()
    rows = list(csv.reader(io.StringIO(text)))
    report = R.sales_by_shipping_mode(jobs.star_build(spark, small_dir)).collect()
    assert text.splitlines()[0] == '"shipping_mode","total_sales","total_orders"'
    assert [(r[0], Decimal(r[1]), int(r[2])) for r in rows[1:]] == [tuple(r) for r in report]
    cities = [r for r in lines.collect() if r["report"] == "cities"]
    assert len(cities) == 11 and "E" not in "".join(r["line_text"] for r in cities[1:])


def test_warehouse_refresh(spark, small_dir, root):
    result = jobs.warehouse_refresh(spark, small_dir, root=root)
    assert_matches(result, small_dir, WH.WAREHOUSE_REFRESH_SQL)
    recon = {(r["comparison"], r["metric"]): r for r in result.collect()}
    assert len(recon) == 8
    for key, row in recon.items():
        assert row["passed"] == (key[0] != "staging_vs_fact"), key
    assert spark.table("dw.sales_fact").count() == recon[("shipping_vs_fact", "records")]["actual"]
    staged = spark.table("stg.orders").count()
    assert staged == recon[("staging_vs_fact", "records")]["expected"]
    assert spark.table("stg.people").count() > 0


def test_failed_checks_leave_previous_star(spark, small_dir, root):
    wh, build = jobs.load_star(spark, small_dir, root)
    assert wh.build_and_publish(build).passed
    broken = wh.start_build(staged_lines=build.staged)
    broken.geo_dim = broken.geo_dim.where("geo_id > 1")
    broken.sales_fact = build.sales_fact
    assert not wh.build_and_publish(broken).passed
    assert wh.current() == build.build_id
    assert spark.table(WH.POINTER).first()["build_id"] == build.build_id


def test_one_statement_switches_all_readers(spark, small_dir, root, monkeypatch):
    wh, first = jobs.load_star(spark, small_dir, root)
    wh.build_and_publish(first)
    second = wh.start_build(staged_lines=first.staged.where("row_id % 2 = 0"))

    def lines_seen():
        """Lines per published object, each read on its own."""
        return (spark.table("dw.sales_fact").count(), spark.table("stg.orders").count(),
                spark.table("dw.v_sales_by_category").agg(F.sum("total_sales")).first()[0])

    whole, seen, run = lines_seen(), [], spark.sql

    def watched(query, *args, **kwargs):
        before = lines_seen()
        out = run(query, *args, **kwargs)
        seen.append((before, lines_seen()))
        return out

    monkeypatch.setattr(type(spark), "sql", lambda self, query, *a, **k: watched(query, *a, **k))
    wh.build_and_publish(second)
    monkeypatch.undo()
    half = lines_seen()
    assert half != whole and {state for pair in seen for state in pair} == {whole, half}
    assert sum(before != after for before, after in seen) == 1


def test_going_back_to_the_first_build(spark, small_dir, root):
    rows = jobs.rollback_star(spark, small_dir, root=root).collect()
    steps = [{r["object_name"]: (r["record_count"], r["total_sales"]) for r in rows if r["step"] == i} for i in (1, 2, 3)]
    assert steps[0] == steps[2] != steps[1] and len(steps[0]) == 10
    for step in steps:
        assert len({total for _, total in step.values() if total is not None}) == 1
    with pytest.raises(RuntimeError):
        WH.Warehouse(spark, root).roll_back()


def test_rebuild_keeps_known_keys(spark, small_dir, root):
    assert_matches(jobs.star_rebuild(spark, small_dir, root=root), small_dir, WH.STAR_REBUILD_SQL)
    wh = WH.Warehouse(spark, root)
    new = wh.current()
    shrunk = wh.start_build(staged_lines=spark.table("stg.orders").where("row_id % 3 = 0"), known=wh.registers(new))
    wh.build_and_publish(shrunk)
    again = wh.start_build(staged_lines=spark.read.parquet(wh.table_path(new, "stg", "orders")), known=wh.registers(wh.current()))
    for name in ("shipping_dim", "customer_dim", "geo_dim", "product_dim"):
        before = sorted(map(str, spark.read.parquet(wh.table_path(new, "dw", name)).collect()))
        assert sorted(map(str, getattr(again, name).collect())) == before


def test_export_lines_match_reference_sql(spark, odd_dir, root):
    assert_matches(jobs.export_report_csv(spark, odd_dir, root=root), odd_dir, R.EXPORT_REPORT_CSV_SQL)


def test_data_dictionary(spark, small_dir, root):
    rows = jobs.data_dictionary(spark, small_dir, root=root).collect()
    objects = {r["object_name"]: r["object_type"] for r in rows if r["position"] == 0}
    assert sorted(objects) == sorted(C.DESCRIPTIONS) and list(objects.values()).count("table") == 9
    assert all((r["description"] or "").strip() for r in rows)
    for name, schema in C.TABLE_SCHEMAS.items():
        found = [(r["column_name"], r["data_type"]) for r in rows if r["object_name"] == name and r["position"]]
        assert found == [(f.name, f.dataType.simpleString()) for f in schema]


def test_rejects_look_up_missing_lines_only(small_build, monkeypatch):
    looked_up, resolve = [], STAR.resolve_keys
    monkeypatch.setattr(STAR, "resolve_keys", lambda lines, *dims: looked_up.append(lines.count()) or resolve(lines, *dims))
    build = STAR.StarBuild(staged_lines=small_build.staged)
    assert build.rejects.isEmpty() and looked_up == [build.clean.count(), 0]
    partial = STAR.StarBuild(staged_lines=small_build.staged)
    partial.geo_dim = small_build.geo_dim.where("geo_id > 1")
    missing = partial.clean.count() - partial.sales_fact.count()
    assert missing > 0 and looked_up[2:] == [partial.clean.count()]
    assert [tuple(r) for r in partial.rejects.groupBy("missing_keys").count().collect()] == [("geo_id", missing)]
    assert looked_up[3:] == [missing]
