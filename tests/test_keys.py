"""Surrogate keys: dense keys in natural-key order, whatever the partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.keys import assign_keys


@pytest.mark.parametrize("cols", [["customer_id"], ["country", "city", "state", "postal_code"],
                                  ["product_id", "product_name", "segment"]])
def test_keys_equal_row_numbers(spark, odd_build, cols):
    members = odd_build.clean.select(*cols).distinct()
    order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    expected = sorted(tuple(r) for r in members.select(F.row_number().over(order), F.struct(*cols)).collect())
    keyed = assign_keys(members.repartition(13), cols, "k")
    assert keyed.rows == len(expected)
    assert sorted(tuple(r) for r in keyed.table.select("k", F.struct(*cols)).collect()) == expected


def test_no_members_give_no_keys(spark):
    keyed = assign_keys(spark.createDataFrame([], "v string"), ["v"], "k")
    assert keyed.rows == 0 and keyed.table.count() == 0


def test_keys_follow_code_point_order_with_nulls_first(spark):
    # Made-up members for the test: mixed case, a combining mark and a NULL.
    values = [("b",), ("B",), ("a",), ("\u00e9",), ("e\u0301",), (None,), ("ab",)]
    df = spark.createDataFrame(values, "v string")
    keyed = assign_keys(df, ["v"], "k", start_after=100).table
    got = [r["v"] for r in keyed.orderBy("k").collect()]
    assert got == [None, "B", "a", "ab", "b", "e\u0301", "\u00e9"]
    assert sorted(r["k"] for r in keyed.collect()) == list(range(101, 108))


def test_keys_independent_of_partition_count(spark, small_build):
    members = small_build.clean.select("customer_id").distinct()
    runs = []
    for parts in (1, 3, 17):
        with_parts = members.repartition(parts, F.col("customer_id"))
        keyed = assign_keys(with_parts, ["customer_id"], "k").table
        runs.append(sorted(tuple(r) for r in keyed.collect()))
    assert runs[0] == runs[1] == runs[2]
