"""Importance resampling against a plain version of the same formulas."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from starmart.llm import importance

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def buckets_of(text):
    return [zlib.crc32(w.encode()) % 10_000 for w in WORDS.findall((text or "").translate(UPPER))]


def plain_ranks(docs, target):
    raw = Counter(b for _, t in docs for b in buckets_of(t))
    wanted = Counter(b for t in target for b in buckets_of(t))
    n, m = sum(raw.values()), sum(wanted.values())
    out = []
    for i, text in docs:
        found = buckets_of(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (n + 10_000) / ((raw[b] + 1) * (m + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[:len(able) * 10 // 100])}
    return sorted((*r, ranks.get(r[0])) for r in out)


@pytest.fixture(scope="module")
def rows():
    # Made-up texts with separators of all kinds, letters beyond ASCII, and words that touch across documents.
    rng = random.Random(5)
    vocabulary = ["Alpha", "beta", "ÉTÉ", "x1", "don't", "a_b", "日本語", "Ωmega", "v2.0", "gamma" * 30]
    docs = [(i, rng.choice(["", " "]).join(rng.choice(vocabulary) + rng.choice([" ", "\n", "-", "\x00", ". "]) for _ in range(rng.randrange(60))))
            for i in range(700)]
    return docs + [(700, None), (701, ""), (702, "beta " * 50_000), (703, "beta"), (704, "\x7f[]")]


def test_ranks_equal_the_plain_version(spark, rows):
    target = ["alpha beta beta", "Ωmega x1 日本語", None]
    docs = spark.createDataFrame([(i, t, 1.0, "s") for i, t in rows], "doc_id long, text string, score double, segment string").repartition(7)
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.rank_by_importance(docs, bench)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    expected = plain_ranks(rows, target)
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[0]) == expected
    kept = importance.resample(docs, bench)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in expected if r[4]}


def test_equal_scores_and_repeated_rows(spark):
    scored = spark.createDataFrame([(i % 50, 30, 0, i % 3) for i in range(3000)] + [(None, 30, 0, 2), (1, 5, 0, 99)],
                                   "doc_id long, n_features long, weight long, score long").repartition(6)
    got = importance.rank_highest(scored, "n_features >= 20", 40).where("rank IS NOT NULL").orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 3001 * 40 // 100 + 1))
    keys = [(-r["score"], math.inf if r["doc_id"] is None else r["doc_id"]) for r in got]
    assert keys == sorted(keys) and keys[1000] == (-2, math.inf)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance.rank_by_importance(docs, docs.select("text")).collect() == []
