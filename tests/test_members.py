"""Names over time, agreed spellings and subtotals."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.operators import conform as CF
from starmart.operators import cube as CU
from starmart.operators import history as H
from tests.oracle import assert_matches


@pytest.fixture(params=["small", "odd"])
def build_and_folder(request, small_build, odd_build, small_dir, odd_dir):
    return (small_build, small_dir) if request.param == "small" else (odd_build, odd_dir)


def test_customer_history(build_and_folder):
    build, folder = build_and_folder
    history = H.customer_history(build.clean)
    assert_matches(history, folder, H.CUSTOMER_HISTORY_SQL)
    lines = H.with_name_of_the_time(build.clean, history)
    assert lines.count() == build.clean.count() and lines.where("name_then IS NULL").isEmpty()


def test_a_returning_name_opens_a_new_period(spark):
    # Made-up names; the line with the highest id of a day counts, whenever it was loaded.
    day = lambda d: dt.date(2024, 5, d)
    rows = [(1, "A", day(1), "Jo"), (9, "A", day(3), "Jo  "), (2, "A", day(3), "Other"), (3, "A", day(7), "jo"), (4, "A", day(9), "Jo"),
            (5, "B", day(2), "Bo")]
    got = H.customer_history(spark.createDataFrame(rows, "row_id long, customer_id string, order_date date, customer_name string"))
    assert sorted(tuple(r) for r in got.collect() if r["customer_id"] == "A") == [
        ("A", day(1), day(6), "Jo"), ("A", day(7), day(8), "jo"), ("A", day(9), None, "Jo")]


def test_conformed_lines(spark, build_and_folder):
    build, folder = build_and_folder
    assert_matches(build.conformed, folder, CF.CONFORM_ORDERS_SQL)
    assert CF.replaced_values(build.conformed).isEmpty()
    replaced = spark.read.parquet(build.path("stg", "replaced_values"))
    assert not replaced.isEmpty() and replaced.where("value = new_value").isEmpty()


def test_usual_spelling_wins_and_ties_go_by_code_point(spark):
    # Made-up spellings of two places.
    values = ["Köln", "Ko\u0308ln ", "KÖLN", "KÖLN", "KÖLN", "b  B", "B b", None]
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "row_id long, city string")
    got = CF.conform(lines, CF.replaced_values(lines, ["city"]), ["city"])
    assert Counter(r["city"] for r in got.collect()) == {"KÖLN": 5, "B b": 2, None: 1}


def test_sales_cube(build_and_folder):
    build, folder = build_and_folder
    cube = CU.sales_cube(build)
    assert_matches(cube, folder, CU.SALES_CUBE_SQL)
    levels = cube.select(*[F.col(c).isNotNull().alias(c) for c in cube.columns[:6]]).distinct()
    assert levels.count() == 27
    plan = CU.sales_cube(build)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(order_id") == 1 and plan.count("sales:decimal(9,4)") == 1


def test_subtotals_count_an_order_once_in_each_group(spark):
    # Made-up orders; A comes back to its first place and kind after another, and C has no kind.
    rows = [("A", "x", "x1", "p", 1), ("A", "x", "x2", "p", 2), ("A", "y", "y1", "q", 4), ("A", "x", "x1", "q", 8),
            ("B", "x", "x1", "p", 16), ("C", None, None, "p", 32)]
    lines = spark.createDataFrame([(*r, r[-1]) for r in rows], "order_id string, kind string, part string, place string, sales int, profit int")
    got = Counter(tuple(r)[:5] for r in CU.subtotals(lines, [("kind", "part"), ("place",)]).collect())
    expected = Counter()
    for depth in range(3):
        for placed in range(2):
            groups = {}
            for order, kind, part, place, sales in rows:
                group = groups.setdefault((*(kind, part)[:depth], *[None] * (2 - depth), place if placed else None), (set(), []))
                group[0].add(order)
                group[1].append(sales)
            expected.update((*key, len(orders), sum(sales)) for key, (orders, sales) in groups.items())
    assert got == expected


def test_subtotals_are_formed_after_the_lines_are_added_up(spark):
    # Made-up lines: 30,000 orders in one lowest-level group.
    lines = spark.range(30_000).selectExpr("string(id) AS order_id", "'x' AS kind", "'p' AS place", "1 AS sales", "1 AS profit")
    cube = CU.subtotals(lines, [("kind",), ("place",)])
    assert {r["order_count"] for r in cube.collect()} == {30_000}
    made, nodes = [], [cube._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Generate":
            made.append(node.metrics().apply("numOutputRows").value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    assert max(made) == 30_000
