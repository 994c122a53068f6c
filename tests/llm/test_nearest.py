"""Nearest neighbours against all inner products."""

import numpy as np
import pytest

from starmart.llm import nearest


def plain_neighbours(rows, k):
    able = [(i, np.array(v, float)) for i, v in rows
            if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    out = {}
    for i, q in able:
        scored = [(-float((q * v).sum()), j) for j, v in able if j != i and len(v) == len(q)]
        out[i] = [(j, -s) for s, j in sorted(scored)[:k]]
    return out


@pytest.mark.parametrize("scale", [0.0, 1.0])
def test_most_neighbours_are_found(spark, scale):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 24)) * np.exp(scale * rng.standard_normal((3000, 1)))
    vectors[1000:1400] = vectors[0] + 0.01 * rng.standard_normal((400, 24))
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = nearest.nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10).collect()
    expected = plain_neighbours(rows, 10)
    found = {(r["query_id"], r["vec_id"]) for r in got}
    wanted = {(i, j) for i in range(0, 3000, 20) for j, _ in expected[i]}
    assert len(got) == 1500 and len(found & wanted) >= 0.9 * len(wanted)
    for r in got:
        assert r["score"] == pytest.approx(float(vectors[r["query_id"]] @ vectors[r["vec_id"]]), rel=1e-12, abs=1e-12)


def test_odd_vectors_and_ties(spark):
    rows = [(0, [1.0, 0.0]), (9, [2.0, 0.0]), (3, [2.0, 0.0]), (7, [2.0, 0.0]), (4, [0.0, 0.0]), (5, None), (6, [1.0, None]),
            (8, [float("nan"), 1.0]), (10, [float("inf"), 1.0]), (None, [9.0, 9.0]), (11, []), (12, [1.0, 1.0, 1.0]),
            (13, [-1.0, 0.5]), (20, [0.1, 5.0])]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, rank string, score int")
    got = nearest.nearest_neighbours(df, df, 3)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    by_query = {}
    for r in got.orderBy("query_id", "rank").collect():
        by_query.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 6)))
        assert r["rank"] == len(by_query[r["query_id"]])
    assert by_query[0] == [(3, 2.0), (7, 2.0), (9, 2.0)]
    assert by_query[20] == [(13, 2.4), (3, 0.2), (7, 0.2)]
    assert set(by_query) == {0, 3, 7, 9, 13, 20}


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.nearest_neighbours(df, df).collect() == []
