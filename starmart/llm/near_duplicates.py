"""Group near copies: circulant MinHash finds candidates, full shingle sets confirm them.

A document is the set of its distinct 5-word shingles. One permutation scrambles the
shingles; a second one, shifted round by one more step for each coordinate, gives all
coordinates of the signature. Documents that agree in a band of coordinates are candidates.
Candidates are gathered in clusters, and within each cluster the similarity of full sets
decides which documents are linked.

With 40 bands of 5 coordinates, a pair at the threshold of 0.75 is overlooked with a
probability of 2 in 100,000, and rarer the more similar it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import gather, mix, pieces, word_hashes
from starmart.llm.components import components
from starmart.sources.storage import stored

# Multipliers of the five words of a shingle, and of the two permutations.
_WORD_FACTORS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                          0x589965CC75374CC3], np.uint64)
_SHIFT, _SECOND, _THIRD = np.uint32(0x9E3779B9), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)


@dataclass(frozen=True)
class Similarity:
    percent: int = 75
    bands: int = 40
    rows: int = 5
    # Shingles that one task compares at once.
    block_shingles: int = 500_000


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the distinct shingles of every text.

    Words end at ASCII white space, A-Z count as a-z. A text with one to four words has
    their whole sequence as its only shingle; one without words has none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten()
    words = words.filter(pc.greater(pc.binary_length(words), 0))
    counts = pc.list_value_length(split).to_numpy()
    blank = np.add.reduceat(np.append(np.asarray(pc.equal(pc.binary_length(split.flatten()), 0)), False),
                            np.minimum(np.cumsum(counts) - counts, counts.sum())) * (counts > 0)
    ends = np.cumsum(counts - blank)
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(words) else np.zeros(0, np.uint8)
    hashes = word_hashes(data, offsets[:-1] - offsets[0], offsets[1:] - offsets[0])
    out = []
    for end, n in zip(ends.tolist(), (counts - blank).tolist()):
        own = hashes[end - n:end]
        windows = max(n - 4, min(n, 1))
        total = np.zeros(windows, np.uint64)
        for k in range(min(n, 5)):
            total += own[k:k + windows] * _WORD_FACTORS[k]
        out.append(np.unique(mix(total)))
    return out


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """``size`` coordinates (rows) for every non-empty set (columns)."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    first = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)  # the hashes are one permutation already
    out = np.empty((size, len(sets)), np.uint32)
    for k in range(size):
        second = (first + np.uint32(k * int(_SHIFT) % 2**32)) * _SECOND
        second ^= second >> np.uint32(15)
        second *= _THIRD
        out[k] = np.minimum.reduceat(second, starts)
    return out


def _sign(rule: Similarity) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            sets = shingle_sets(piece.column("text"))
            filled = [i for i, s in enumerate(sets) if len(s)]
            digests: list = [None] * len(sets)
            bands: list = [None] * len(sets)
            if filled:
                coordinates = signatures([sets[i] for i in filled], rule.bands * rule.rows).astype(np.uint64)
                keys = np.empty((len(filled), rule.bands), np.uint64)
                for band in range(rule.bands):
                    key = np.full(len(filled), band, np.uint64)
                    for row in coordinates[band * rule.rows:(band + 1) * rule.rows]:
                        key = mix(key * _WORD_FACTORS[0] + row)
                    keys[:, band] = key
                for i, key in zip(filled, keys.view(np.int64)):
                    s = sets[i]
                    digests[i] = np.array([s.sum(), mix(s ^ _WORD_FACTORS[1]).sum()], np.uint64).tobytes()
                    bands[i] = key
            yield pa.RecordBatch.from_arrays([
                piece.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"])

    return run


def _shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        sets = [s.tobytes() for s in shingle_sets(piece.column("text"))]
        yield pa.RecordBatch.from_arrays([*piece.drop_columns(["text"]).columns, pa.array(sets, pa.binary())],
                                         [*piece.drop_columns(["text"]).schema.names, "shingles"])


def linked(ids: np.ndarray, clusters: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest id it is connected to by links among the given sets.

    A set is compared with all others that share a shingle. Sets already connected with the
    first one of their cluster need no comparison of their own: any link between two of
    them changes nothing, and links to others are found from the other side.
    """
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    holder = np.repeat(np.arange(len(sets)), sizes)
    by_shingle = np.argsort(flat, kind="stable")
    counts = np.bincount(flat)
    starts = np.cumsum(counts) - counts
    owners, ends = holder[by_shingle], np.cumsum(sizes)
    parent = np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    # Sets whose shingles are widely shared come first: they connect most others at once.
    shared = np.add.reduceat(counts[flat], ends - sizes) / sizes
    first: dict = {}
    for i in np.lexsort((-shared, clusters)).tolist():
        hub = first.setdefault(clusters[i], i)
        if hub != i and root(i) == root(hub):
            continue
        partners, common = np.unique(gather(owners, starts, counts, flat[ends[i] - sizes[i]:ends[i]]), return_counts=True)
        for j in partners[100 * common >= percent * (sizes[i] + sizes[partners] - common)].tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b, key=lambda x: ids[x])] = min(a, b, key=lambda x: ids[x])
    return ids[[root(i) for i in range(len(sets))]]


def _link_block(rule: Similarity) -> Callable:
    def run(block: pd.DataFrame) -> pd.DataFrame:
        ids = block["doc_id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
        return pd.DataFrame({"a": ids, "b": linked(ids, block["cluster"].to_numpy(), sets, rule.percent)})

    return run


def confirmed_links(docs: DataFrame, clusters: DataFrame, rule: Similarity) -> DataFrame:
    """Edges ``a, b`` that connect the linked documents of every cluster.

    ``clusters`` has ``doc_id, cluster, n_shingles``. Small clusters share a block. A cluster
    beyond ``block_shingles`` is dealt into several blocks and every pair of blocks compared, so
    that no task holds more than two blocks and no link is lost.
    """
    sizes = clusters.groupBy("cluster").agg(F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.col("total") / rule.block_shingles).cast("int")
    all_shingles = sizes.agg(F.sum("total")).first()[0] or 0
    bins = all_shingles // rule.block_shingles + 1
    placed = clusters.join(sizes, "cluster").select(
        "doc_id", "cluster", blocks.alias("blocks"), F.pmod(F.xxhash64("doc_id"), blocks).cast("int").alias("own"))
    # A small cluster's block is its bin; a large one's are numbered within the cluster.
    home = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.col("cluster"))
    members = stored(placed.select("doc_id", "cluster", "blocks", "own", home.alias("home")), "members")
    sets = docs.select("doc_id", "text").join(members, "doc_id").mapInArrow(
        _shingle, "doc_id long, cluster long, blocks int, own int, home long, shingles binary").where(F.length("shingles") > 0)
    dealt = sets.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    key = [F.col("blocks") > 1, F.col("home"), F.least("own", "other"), F.greatest("own", "other")]
    return dealt.groupBy(*[k.alias(f"k{i}") for i, k in enumerate(key)]).applyInPandas(_link_block(rule), "a long, b long")


def near_duplicate_groups(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document row.

    The component id is the smallest ``doc_id`` reachable over links; that document is kept.
    NULL and blank texts have no shingles and are linked with nothing. Rows with the same
    ``doc_id`` count as one document. Rows without ``doc_id`` are kept, with a NULL component.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(rows.mapInArrow(
        _sign(rule), "doc_id long, n_shingles long, digest binary, bands array<long>"), "signatures")
    known = signed.where(F.col("doc_id").isNotNull() & F.col("digest").isNotNull())
    # Equal sets are one class, compared once through its smallest document.
    classes = stored(known.groupBy("digest").agg(F.min("doc_id").alias("class_id")), "classes")
    first = known.join(classes, "digest").where("doc_id = class_id").select("doc_id", "n_shingles", "bands")
    banded = stored(first.select("doc_id", F.explode("bands").alias("band")), "bands")
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("top")).where("b < top")
    candidates = banded.join(shared, "band").where("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct()
    clusters = components(candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    links = confirmed_links(rows, clusters.join(first.drop("bands"), "doc_id"), rule)
    # A document id with several texts connects their classes.
    repeated = known.join(classes, "digest").where("doc_id != class_id").select(
        F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    groups = components(links.where("a != b").unionByName(repeated))
    return (signed.join(groups, signed["doc_id"] == groups["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def keep_one_per_group(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """The rows of ``docs`` that represent their group, columns unchanged.

    Of several rows with the kept ``doc_id``, all stay.
    """
    dropped = stored(near_duplicate_groups(docs, rule).where("not kept").select(
        F.col("doc_id").alias("_dropped")).distinct(), "near-copies")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("_id"))
    return rows.join(dropped, F.col("_id") == F.col("_dropped"), "left_anti").select("row.*")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near copies of every document, and whether it is the one to keep."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
