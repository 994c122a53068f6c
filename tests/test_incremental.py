"""Monthly incremental loads: batch-by-batch merges equal the one-pass end state."""

import datetime as dt
from decimal import Decimal

import pytest

from starmart import contracts as C
from starmart.plans.incremental import IncrementalLoader, final_customer_dim


def _line(row_id, customer_id, name, loaded, postal="01000", product="STA-LA-00000001"):
    # Made-up order lines for the test.
    return (row_id, f"AB-2020-{row_id:06d}", dt.date(2020, 1, 1), dt.date(2020, 1, 2), "Standard",
            customer_id, name, "Business", "Westmark", "Olk", "Normar", postal, "East", product,
            "Stationery", "Labels", "Label", Decimal("1.0000"), 1, Decimal("0.00"),
            Decimal("0.5000000000000000"), loaded)


@pytest.fixture()
def lines(spark):
    ts = lambda m, d=5: dt.datetime(2020, m, d, 12, 0, 0)
    rows = [
        _line(1, "ZZ000001", "Zed One", ts(1)),
        _line(2, "AA000002", "Ann Two", ts(1)),
        _line(3, "MM000003", "Mo Three", ts(2), postal=None),
        _line(4, "AA000002", "Ann Renamed", ts(2)),
        _line(5, "BB000004", "Bo Four", ts(3), postal=None),
        _line(6, "AA000002", "Ann Again", ts(3, 20)),
        _line(7, "AA000002", "Ann Older Id", ts(3, 1), product="STA-LA-00000002"),
        _line(8, "CC000005", "Cy Five", ts(4)),
    ]
    return spark.createDataFrame(rows, C.STAGED_ORDER_LINES)


def test_loader_matches_end_state(spark, lines, tmp_path):
    loader = IncrementalLoader(spark, str(tmp_path / "star"))
    loader.load(lines)
    got = sorted(tuple(r) for r in loader.customer_dim().collect())
    assert got == sorted(tuple(r) for r in final_customer_dim(lines).collect())
    # Keys follow code-point order inside a batch; the highest row_id of a batch names it.
    assert got == [(1, "AA000002", "Ann Older Id"), (2, "ZZ000001", "Zed One"),
                   (3, "MM000003", "Mo Three"), (4, "BB000004", "Bo Four"),
                   (5, "CC000005", "Cy Five")]
    fact = loader.sales_fact()
    assert fact.count() == 8
    assert fact.where("geo_id IS NULL OR cust_id IS NULL OR prod_id IS NULL").count() == 0
    assert fact.select("geo_id").distinct().count() == 2


def test_rerun_skips_and_resume_continues(spark, lines, tmp_path):
    root = str(tmp_path / "star")
    first = IncrementalLoader(spark, root)
    first.load(lines.where("loaded_at < timestamp'2020-03-01 00:00:00'"))
    assert len(first.committed()) == 2
    resumed = IncrementalLoader(spark, root)
    resumed.load(lines)
    assert len(resumed.committed()) == 4
    before = sorted(tuple(r) for r in resumed.customer_dim().collect())
    resumed.load(lines)
    assert len(resumed.committed()) == 4
    assert sorted(tuple(r) for r in resumed.customer_dim().collect()) == before
    assert resumed.sales_fact().count() == 8


@pytest.mark.parametrize("months", [1, 3])
def test_months_per_commit_change_nothing(spark, lines, tmp_path, months):
    loader = IncrementalLoader(spark, str(tmp_path / "star"))
    loader.load(lines, months_per_commit=months)
    assert [r["number"] for r in loader.committed()] == [1, 2, 3, 4]
    assert sorted(tuple(r) for r in loader.customer_dim().collect()) == sorted(tuple(r) for r in final_customer_dim(lines).collect())
    assert loader.sales_fact().count() == 8


def test_a_stopped_pass_is_repeated(spark, lines, tmp_path, monkeypatch):
    loader = IncrementalLoader(spark, str(tmp_path / "star"))
    append, passes = IncrementalLoader._append_facts, []

    def stop_at_second(self, *args):
        append(self, *args)
        passes.append(1)
        if len(passes) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(IncrementalLoader, "_append_facts", stop_at_second)
    with pytest.raises(RuntimeError):
        loader.load(lines, months_per_commit=2)
    assert loader.sales_fact().count() < 8
    loader.load(lines, months_per_commit=2)
    assert sorted(r[0] for r in loader.sales_fact().select("sales_id").collect()) == list(range(1, 9))
    assert sorted(tuple(r) for r in loader.customer_dim().collect()) == sorted(tuple(r) for r in final_customer_dim(lines).collect())


def test_registered_load(spark, small_dir, tmp_path):
    from starmart import jobs
    from starmart.plans.incremental import INCREMENTAL_STAR_LOAD_SQL
    from tests.oracle import assert_matches
    first = jobs.incremental_star_load(spark, small_dir, root=str(tmp_path))
    assert_matches(first, small_dir, INCREMENTAL_STAR_LOAD_SQL)
    done = len(IncrementalLoader(spark, str(tmp_path)).committed())
    assert sorted(jobs.incremental_star_load(spark, small_dir, root=str(tmp_path)).collect()) == sorted(first.collect())
    assert len(IncrementalLoader(spark, str(tmp_path)).committed()) == done > 50


def test_later_delivery_within_a_merged_month(spark, lines, tmp_path):
    loader = IncrementalLoader(spark, str(tmp_path / "star"))
    loader.load(lines.where("row_id <> 2"))
    loader.load(lines)
    assert sorted(r[0] for r in loader.sales_fact().select("sales_id").collect()) == list(range(1, 9))
    assert loader.sales_fact().where("cust_id IS NULL").count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_end_state_matches_reference_sql(which, small_build, odd_build, small_dir, odd_dir):
    from starmart.plans.incremental import INCREMENTAL_STAR_LOAD_SQL
    from tests.oracle import assert_matches
    build, folder = (small_build, small_dir) if which == "small" else (odd_build, odd_dir)
    assert_matches(final_customer_dim(build.clean), folder, INCREMENTAL_STAR_LOAD_SQL)


def test_loader_on_odd_lines_first_months(spark, odd_build, tmp_path):
    early = odd_build.clean.where("loaded_at < timestamp'2018-07-01 00:00:00'")
    loader = IncrementalLoader(spark, str(tmp_path / "star"))
    loader.load(early)
    got = sorted(tuple(r) for r in loader.customer_dim().collect())
    assert got == sorted(tuple(r) for r in final_customer_dim(early).collect())
    fact = loader.sales_fact()
    assert fact.count() == early.count()
    assert fact.where("cust_id IS NULL OR geo_id IS NULL OR prod_id IS NULL OR ship_id IS NULL").count() == 0
