"""Nearest neighbours by largest inner product, found with a forest of hash prefixes.

A tree gives every vector a string of bits: on which side of random planes it lies. Vectors at a
small angle share long prefixes. A tree is just the sorted array of these strings, so all vectors
that share a prefix with a query stand next to each other.

A search goes down to the longest prefixes that the query shares with enough vectors in all
trees together, and scores those. The nearest of them tell whether the search must climb: with
the angle of the last wanted neighbour it is known how likely a vector at least as near shares a
prefix of a given length in one of the trees. All trees climb together, a few bits at a time, until
that is likely enough. Queries in dense places so look at few vectors, and queries without close
neighbours at many.

The indexed vectors are dealt into blocks of bounded size, and each block has a forest of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TREES = 32
BITS = 63
SEEN = 0.93  # wanted chance to have seen a vector as near as the last neighbour
FIRST_LOOK = 40  # vectors to score before the first climb, for each wanted neighbour
CLIMB = 2
NEIGHBOURS = 20
QUERY_STEP = 20
BLOCK_ROWS = 200_000
LEAST_BLOCK_ROWS = 4_000
SCORES_AT_ONCE = 1 << 22
_SEED = 20240611


def usable(vector: Column) -> Column:
    """True for vectors with only finite components, at least one of them not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class PrefixForest:
    """Sorted arrays of hash strings over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES):
        self.vectors = vectors
        norms = np.linalg.norm(vectors, axis=1)
        # One more coordinate puts all vectors on one sphere, where a larger inner product with
        # a query is a smaller angle to it.
        self.radius = norms.max()
        height = np.sqrt(np.maximum(self.radius**2 - norms**2, 0))
        self.planes = np.random.default_rng(_SEED).standard_normal((trees, vectors.shape[1] + 1, BITS))
        self.order, self.strings = [], []
        for plane in self.planes:
            strings = self._hash(vectors, height, plane)
            order = np.argsort(strings)
            self.order.append(order)
            self.strings.append(strings[order])

    @staticmethod
    def _hash(vectors: np.ndarray, height: np.ndarray, plane: np.ndarray) -> np.ndarray:
        out = np.empty(len(vectors), np.uint64)
        for a in range(0, len(vectors), 10_000):
            b = a + 10_000
            above = vectors[a:b] @ plane[:-1] + height[a:b, None] * plane[-1] > 0
            out[a:b] = np.packbits(np.pad(above, ((0, 0), (64 - BITS, 0))), axis=1).view(">u8").ravel()
        return out

    def _ranges(self, tree: int, strings: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the vectors stand that share the first ``lengths`` bits of ``strings``."""
        free = (BITS - lengths).astype(np.uint64)
        low = (strings >> free) << free
        high = low | ((np.uint64(1) << free) - np.uint64(1))
        return np.searchsorted(self.strings[tree], low), np.searchsorted(self.strings[tree], high, side="right")

    def _longest(self, strings: np.ndarray, enough: int) -> np.ndarray:
        """The longest prefixes of each query that ``enough`` vectors of all trees together share."""
        low, high = np.zeros(strings.shape[1], np.int64), np.full(strings.shape[1], BITS)
        while (low < high).any():
            middle = (low + high + 1) // 2
            found = np.zeros(len(low), np.int64)
            for tree, own in enumerate(strings):
                first, last = self._ranges(tree, own, middle)
                found += last - first
            low, high = np.where(found >= enough, middle, low), np.where(found >= enough, high, middle - 1)
        return low

    def _needed(self, worst: np.ndarray) -> np.ndarray:
        """Prefix length at which a vector with the cosine ``worst`` has been seen with the wanted chance."""
        same_side = 1 - np.arccos(np.clip(worst, -1, 1 - 1e-12)) / np.pi
        in_one_tree = 1 - (1 - SEEN) ** (1 / len(self.planes))
        with np.errstate(divide="ignore"):
            length = np.floor(np.log(in_one_tree) / np.log(same_side))
        return np.clip(length, 0, BITS).astype(np.int64)

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """``query, row, score`` of the ``k`` nearest rows found for each query, the query's own id left out."""
        norms = np.linalg.norm(queries, axis=1)
        strings = np.stack([self._hash(queries, np.zeros(len(queries)), plane) for plane in self.planes])
        worst = np.full(len(queries), -np.inf)
        lengths = self._longest(strings, FIRST_LOOK * k)
        found, climbing = [], np.arange(len(queries))
        while len(climbing):
            found.append(self._score(climbing, queries, own, ids, strings, lengths, worst, k))
            needed = self._needed(worst / (norms * self.radius))
            climbing = np.flatnonzero(needed < lengths)
            lengths = np.minimum(lengths, np.maximum(needed, lengths - CLIMB))
        query, row = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
        query, row = np.divmod(np.unique(query * len(ids) + row), len(ids))
        score = np.empty(len(query))
        for a in range(0, len(query), 50_000):
            b = a + 50_000
            score[a:b] = (queries[query[a:b]] * self.vectors[row[a:b]]).sum(axis=1)
        by = np.lexsort((ids[row], -score, query))
        query, row, score = query[by], row[by], score[by]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        return query[rank < k], row[rank < k], score[rank < k]

    def _score(self, which, queries, own, ids, strings, lengths, worst, k) -> np.ndarray:
        """Pairs of queries and rows that share a prefix and may belong to the ``k`` nearest.

        Queries with the same prefix are scored together. ``worst`` keeps the score of the
        last of the ``k`` nearest so far; pairs clearly below it are left out.
        """
        pairs = [np.empty((2, 0), np.int64)]
        for tree, order in enumerate(self.order):
            first, last = self._ranges(tree, strings[tree][which], lengths[which])
            by = np.lexsort((last, first))
            cuts = np.flatnonzero(np.diff(first[by], prepend=-1) | np.diff(last[by], prepend=-1))
            for group in np.split(by, cuts[1:]):
                if not len(group) or first[group[0]] == last[group[0]]:
                    continue
                rows = order[first[group[0]]:last[group[0]]]
                step = max(1, SCORES_AT_ONCE // len(rows))
                for a in range(0, len(group), step):
                    query = which[group[a:a + step]]
                    scores = queries[query] @ self.vectors[rows].T
                    scores[own[query][:, None] == ids[rows]] = -np.inf
                    if len(rows) >= k:
                        worst[query] = np.maximum(worst[query], np.partition(scores, -k, axis=1)[:, -k])
                    # Products of equal vectors may differ in the last digits, so ties get some room.
                    room = 1e-9 * self.radius * np.abs(queries[query]).sum(axis=1)
                    at, col = np.nonzero((scores >= (worst[query] - room)[:, None]) & (scores > -np.inf))
                    pairs.append(np.stack([query[at], rows[col]]))
        return np.concatenate(pairs, axis=1)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, nearest first.

    Both tables have ``vec_id`` and ``embedding``; other columns are not read. A row with the query's
    own id is no candidate. Ties go to the smaller id. Rows without an id, and vectors that are
    NULL, zero, or hold NULL or non-finite components, take no part. Vectors of another length than
    the query's are never near it. Scores are inner products in double precision.

    Every block of vectors meets every group of queries once, so no row is missed by the dealing
    and none of both sides has to fit into one task.
    """
    spark = vectors.sparkSession

    def clean(df: DataFrame) -> DataFrame:
        return (df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"),
                        F.size("embedding").alias("length")))

    indexed, asked = clean(vectors), clean(queries)
    n, m = indexed.count(), asked.count()
    blocks = max(-(-n // BLOCK_ROWS), min(2 * spark.sparkContext.defaultParallelism, n // LEAST_BLOCK_ROWS), 1)
    groups = max(-(-m // BLOCK_ROWS), 1)

    def dealt(df: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(own_parts)).cast("int")
        return df.select("*", part.alias(own), F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        query = row = np.empty(0, np.int64)
        score = np.empty(0)
        ids, own = (t.column("vec_id").to_numpy() for t in (left, right))
        if len(ids) and len(own):
            query, row, score = PrefixForest(_matrix(left.column("embedding"))).search(
                _matrix(right.column("embedding")), own, ids, k)
        return pa.table({"query_id": own[query], "vec_id": ids[row], "score": score})

    keys = ["length", "block", "part"]
    found = (dealt(indexed, "block", blocks, "part", groups).groupBy(*keys)
             .cogroup(dealt(asked, "part", groups, "block", blocks).groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_twentieth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search the ``embeddings`` table in ``source_dir`` for the neighbours of every twentieth vector."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
