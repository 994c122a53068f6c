"""Physical plan shapes: partial aggregation before shuffles, pruned scans, no per-row Python."""

from contextlib import contextmanager

from starmart import jobs
from starmart.operators import baskets as B
from starmart.operators import quality as Q
from starmart.operators import reports as R
from starmart.operators.cleanse import removed_replays, tag_replays, without_replays
from starmart.operators.fact import resolve_keys
from starmart.operators.staging import stage_orders
from starmart.plans import incremental as INC
from starmart.plans import warehouse as WH
from starmart.sources.tables import read_order_lines
from starmart.streaming import ingest
from starmart.streaming.ingest import judge_order_batch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_collapses_copies_before_the_shuffle(spark, small_dir):
    p = plan(stage_orders(read_order_lines(spark, small_dir)).rows)
    assert "partial_min" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_replay_grouping_is_partial(spark, small_build):
    p = plan(tag_replays(small_build.staged))
    assert "partial_min" in p and "partial_count" in p


def test_reports_over_published_star(spark, small_dir, tmp_path):
    root = str(tmp_path / "wh")
    jobs.build_star(spark, small_dir, root=root)
    wh = WH.Warehouse(spark, root)
    star = wh.read_star(wh.current())
    shipping = plan(R.sales_by_shipping_mode(star))
    assert "BroadcastHashJoin" in shipping
    assert "ReadSchema: struct<ship_id:bigint,order_id:string,sales:decimal(9,4)>" in shipping
    summary = plan(R.customers_summary(star))
    assert "partial_count(distinct" in summary
    for df in (R.sales_by_category(star), R.profit_by_city(star), Q.fact_totals(star.sales_fact)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_only_the_normaliser_uses_python(small_build):
    p = plan(Q.near_duplicate_members(small_build.clean))
    assert "ArrowEvalPython" in p and "BatchEvalPython" not in p


@contextmanager
def large_tables(spark):
    """Every table counts as too large for Spark to broadcast it by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_replays_are_removed_without_a_shuffle_of_whole_lines(spark, small_build):
    with large_tables(spark):
        assert plan(removed_replays(small_build.staged)).count("Exchange hashpartitioning") == 1
        assert "Exchange hashpartitioning" not in plan(without_replays(small_build.staged, small_build.removed))


def test_lines_without_copies_are_staged_without_a_shuffle(spark, small_dir):
    with large_tables(spark):
        p = plan(stage_orders(read_order_lines(spark, small_dir)).rows)
    assert p.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in p


def test_customer_keys_are_looked_up_without_a_shuffle(spark, small_build):
    b = small_build
    with large_tables(spark):
        assert "hashpartitioning(customer_id" not in plan(
            resolve_keys(b.clean, b.shipping_dim, b.geo_dim, b.customer_dim, b.product_dim))


def test_monthly_facts_look_up_customers_without_a_shuffle(spark, small_build, tmp_path, monkeypatch):
    b, plans = small_build, []
    monkeypatch.setattr(INC, "write_new", lambda df, path, partition_by=None: plans.append(plan(df)))
    dims = {name: getattr(b, name) for name in INC.DIMENSIONS}
    with large_tables(spark):
        INC.IncrementalLoader(spark, str(tmp_path))._append_facts(INC.with_batches(b.clean), dims, "first")
    assert "hashpartitioning(customer_id" not in plans[0]


def test_baskets_are_brought_together_once(spark, small_build):
    with large_tables(spark):
        p = plan(B.products_bought_together(small_build))
    assert p.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in p


def test_a_stream_does_not_shuffle_the_lines_it_accepts(spark, small_dir):
    with large_tables(spark):
        judged = judge_order_batch(read_order_lines(spark, small_dir))
        assert "Exchange hashpartitioning" not in plan(judged.accepted)


def test_a_stream_shuffles_copies_and_digests_only(spark, small_dir, monkeypatch):
    plans = {}
    store = ingest.stored
    monkeypatch.setattr(ingest, "stored", lambda df, purpose: plans.update({purpose: plan(df)}) or store(df, purpose))
    with large_tables(spark):
        judge_order_batch(read_order_lines(spark, small_dir))
    assert "SortMergeJoin" not in plans["batch"]
    assert plans["judged"].count("Exchange hashpartitioning") == 1
