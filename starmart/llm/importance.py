"""Importance resampling: draw the documents whose words are most typical of a target corpus.

Every word falls into one of a fixed number of buckets. A bucket's gain is the logarithm of how
much more often it occurs in the target than in the documents, and a document's weight is the sum
of its words' gains. Adding Gumbel noise to the weights and taking the highest scores draws
without replacement in proportion to the weights.

The highest scores are found by parallel sorting by regular sampling. Each task sorts its own
documents; rows at regular places of these runs give the splitters; rows between two splitters are
brought together and merged; counts of the segments before give exact ranks. Only segments
that hold drawn documents are moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import pieces
from starmart.sources.storage import stored

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = "2024"
SEGMENT_ROWS = 1_000_000
SAMPLES_PER_SEGMENT = 20
WORDS_AT_ONCE = 1 << 17

# Lower-case form of the bytes that words consist of: digits, letters and everything beyond ASCII.
_WORD_BYTES = np.zeros(256, np.uint8)
for _first, _last, _shift in ((0x30, 0x39, 0), (0x41, 0x5A, 32), (0x61, 0x7A, 0), (0x80, 0xFF, 0)):
    _WORD_BYTES[_first:_last + 1] = np.arange(_first + _shift, _last + _shift + 1)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every slice of ``data``: one byte of all slices at a time."""
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    left, at = np.arange(len(starts)), starts
    while len(left):
        now = crc[left]
        crc[left] = _CRC[(now ^ data[at]) & 0xFF] ^ (now >> 8)
        more = at + 1 < ends[left]
        left, at = left[more], at[more] + 1
    return ~crc


def word_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word of some texts in order, and the number of words of each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    data = _WORD_BYTES[raw]
    inside = data > 0
    first = np.append(True, ~inside[:-1])[:len(data)]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(inside & first)
    last = np.append(first[1:] | ~inside[1:], True)[:len(data)]
    ends = np.flatnonzero(inside & last) + 1
    out = np.empty(len(starts), np.int64)
    for a in range(0, len(starts), WORDS_AT_ONCE):
        b = a + WORDS_AT_ONCE
        out[a:b] = crc32_of(data, starts[a:b], ends[a:b]) % buckets
    return out, np.diff(np.searchsorted(starts, offsets))


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket; only these sums reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for piece in pieces(batches, "text"):
            total += np.bincount(word_buckets(piece.column("text"), buckets)[0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "n"])

    sums = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in sums.collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the documents."""
    n = float(len(raw))
    ratio = (target + 1.0) * (raw.sum() + n) / ((raw + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def score_documents(docs: DataFrame, gain: np.ndarray, seed: str = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score`` of every document; no words give weight 0.

    The noise of a document depends on the seed and its id alone, so that reruns agree.
    """
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            bucket, sizes = word_buckets(piece.column("text"), len(gain))
            sums = np.append(0, np.cumsum(gain[bucket]))
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(sizes), pa.array(sums[ends] - sums[ends - sizes])],
                ["doc_id", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_features long, weight long")
    digest = F.sha2(F.concat_ws(":", F.lit(seed), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    noise = F.floor(-1000 * F.log(-F.log(uniform))).cast("long")
    return weighed.withColumn("score", F.col("weight") + noise)


_LAST_ID = 2**63 - 1


def _keys(rows: pa.RecordBatch) -> np.ndarray:
    """Byte strings that sort like the rows: falling score, then id (NULL last), then place in the runs."""
    score, doc_id, run, place = (rows.column(c).fill_null(_LAST_ID).to_numpy(zero_copy_only=False).astype(np.int64)
                                 for c in ("score", "doc_id", "run", "place"))
    biased = np.stack([~score, doc_id, run, place], axis=1).view(np.uint64) ^ np.uint64(1 << 63)
    return np.ascontiguousarray(biased.astype(">u8")).view("S32").ravel()


def _splitters(runs: DataFrame, rows: int, segments: int) -> np.ndarray:
    """Keys that cut all runs into about equal segments, from rows at regular places of each run.

    The driver gets at most ``SAMPLES_PER_SEGMENT`` rows for each segment and one for each run.
    """
    step = max(1, rows // (segments * SAMPLES_PER_SEGMENT))
    samples = runs.where(F.col("place") % step == 0).select("score", "doc_id", "run", "place").toArrow()
    keys = np.sort(np.concatenate([np.empty(0, "S32"), *map(_keys, samples.to_batches())]))
    return keys[np.arange(1, segments) * len(keys) // segments] if len(keys) else keys


def _number_segments(runs: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Add the number of the segment that each row of the runs belongs to."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment = np.searchsorted(splitters, _keys(batch), side="right")
            yield batch.append_column("segment", pa.array(segment.astype(np.int64)))

    return runs.mapInArrow(number, runs.select("*", F.lit(0).cast("long").alias("segment")).schema)


def rank_highest(scored: DataFrame, eligible: str, percent: int) -> DataFrame:
    """Add ``rank``: 1, 2, 3 for the highest scores among eligible rows, NULL for all others.

    ``percent`` of the eligible rows, rounded down, get a rank. Equal scores go by smaller ``doc_id``.
    """
    spark = scored.sparkSession
    by_score = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    runs = stored(scored.withColumn("eligible", F.expr(eligible))
                  .sortWithinPartitions(F.col("eligible").desc(), *by_score)
                  .withColumn("run", F.spark_partition_id().cast("long"))
                  .withColumn("place", F.monotonically_increasing_id() % F.lit(2**33)), "runs")
    chosen, others = runs.where("eligible"), runs.where("NOT eligible")
    rows = chosen.count()
    segments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // SEGMENT_ROWS)
    numbered = stored(_number_segments(chosen, _splitters(chosen, rows, segments)), "segments")
    # One number for each segment reaches the driver.
    sizes = np.zeros(segments, np.int64)
    for row in numbered.groupBy("segment").count().collect():
        sizes[row["segment"]] = row["count"]
    before = np.cumsum(sizes) - sizes
    drawn = rows * percent // 100
    last = int(np.searchsorted(before, drawn)) - 1
    offset = F.element_at(F.lit(before.tolist()).cast("array<long>"), (F.col("segment") + 1).cast("int"))
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*by_score, "run", "place"))
    rank = F.when(offset + place <= drawn, offset + place).cast("long")
    none = F.lit(None).cast("long")
    return (numbered.where(F.col("segment") <= last).select(*scored.columns, rank.alias("rank"))
            .unionByName(numbered.where(F.col("segment") > last).select(*scored.columns, none.alias("rank")))
            .unionByName(others.select(*scored.columns, none.alias("rank"))))


def rank_by_importance(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
                       buckets: int = BUCKETS, seed: str = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs``; drawn rows have a rank.

    Only ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target`` are read, so other columns may
    have any names. A NULL text has no words; a NULL id comes last among equal scores. Repeated
    rows are ranked one by one. Empty tables give an empty result, an empty target plain noise.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    return rank_highest(score_documents(docs, gain, seed), f"n_features >= {min_words}", percent)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The drawn documents with all their columns; documents that share an id stay or go together."""
    drawn = rank_by_importance(docs, target, percent).where("rank IS NOT NULL").select(F.col("doc_id").alias("_drawn"))
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["_drawn"]), "left_semi")


def document_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the ``documents`` table in ``source_dir`` by likeness to its ``benchmark`` table."""
    return rank_by_importance(spark.read.parquet(f"{source_dir}/documents.parquet"),
                              spark.read.parquet(f"{source_dir}/benchmark.parquet"))
