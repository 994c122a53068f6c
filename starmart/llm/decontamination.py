"""Remove training documents that contain passages of evaluation benchmarks.

Spaced seeds find the overlaps: a fixed mask marks which of a few neighbouring words count,
so a changed word between them does not hide a match. Seeds of benchmark and documents are
joined by hash, and the words around every hit are then compared one by one. A document is
reported when, somewhere around a hit, a stretch of ``min_overlap`` words (or the whole
benchmark item, if shorter) agrees in at least ``min_equal_percent`` of them. The two masks
together hit every stretch of 13 words with up to two changed words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.storage import stored
from starmart.llm.text import ARRAY_END, exploded, let

# Words end at white space and at punctuation.
BREAKS = r"[\x20\x09-\x0D.,;:!?\"'()\[\]{}]+"
# All masks begin with three counting words; these are looked up first.
MASKS = ("1110111", "111010011")
REACH = max(map(len, MASKS))
OPENING_BITS = 18


@dataclass(frozen=True)
class Overlap:
    min_overlap: int = 13
    min_equal_percent: int = 80


def compared_words(text: Column) -> Column:
    """Hashes of the lower-cased words without punctuation."""
    parts = F.filter(F.split(F.lower(text), BREAKS), lambda w: w != "")
    return F.coalesce(F.transform(parts, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def openings(hashes: Column) -> Column:
    """For every word, a bucket of it and the two words after it."""
    pairs = F.zip_with(hashes, F.slice(hashes, 2, ARRAY_END),
                       lambda a, b: F.shiftleft(a, 1).bitwiseXOR(F.coalesce(b, F.lit(0))))
    return F.zip_with(pairs, F.slice(hashes, 3, ARRAY_END), lambda ab, c: F.shiftrightunsigned(
        F.shiftleft(ab, 1).bitwiseXOR(F.coalesce(c, F.lit(0))), 64 - OPENING_BITS).cast("int"))


def seeds_at(hashes: Column, i: Column, reach: int) -> Column:
    """Seeds of all masks at word ``i``, with the words up to ``reach`` before and after.

    Positions outside the text are NULL in ``around``. A mask that does not fit into the
    text, and a short text as a whole, is filled with the value 0 at its missing words.
    """
    seeds = [F.xxhash64(F.lit(k), *[F.coalesce(F.get(hashes, i + p), F.lit(0)) for p, used in enumerate(mask) if used == "1"])
             for k, mask in enumerate(MASKS)]
    around = F.transform(F.sequence(i - reach, i + reach + REACH - 1),
                         lambda p: F.when(p >= 0, F.get(hashes, p)))
    return F.struct(F.array(*seeds).alias("seeds"), i.alias("at"), around.alias("around"))


def benchmark_seeds(benchmark: DataFrame, rule: Overlap) -> DataFrame:
    """``seed, item_id, item_words, item_around`` for every word of every item."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", compared_words(F.col("text")).alias("h"))
    spots = items.where(F.size("h") > 0).select(
        "item_id", F.size("h").alias("item_words"), "h", F.posexplode("h").alias("i", "_"))
    seeded = spots.select("item_id", "item_words", seeds_at(F.col("h"), F.col("i"), rule.min_overlap).alias("s"))
    return seeded.select(F.explode("s.seeds").alias("seed"), "item_id", "item_words",
                         F.col("s.around").alias("item_around"))


def known_openings(benchmark: DataFrame) -> list[int]:
    """One bit for each bucket, set if it holds three neighbouring words of an item.

    64 buckets share a signed number. The list has a fixed length and becomes a part of the
    query plan, of which the driver keeps several copies, so it must be short.
    """
    items = benchmark.select(compared_words(F.col("text")).alias("h"))
    buckets = items.select(F.explode(openings(F.col("h"))).alias("bucket"))
    bits = buckets.groupBy(F.shiftright("bucket", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, bucket & 63)")).alias("bits"))
    flags = [0] * (2**OPENING_BITS // 64)
    for row in bits.collect():
        flags[row["at"]] = row["bits"]
    return flags


def best_agreement(a: Column, b: Column, length: Column) -> Column:
    """Most equal words in any ``length`` neighbouring positions of two aligned arrays."""
    def best(equal: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(equal) - length, F.lit(0)))
        return F.array_max(F.transform(starts, lambda s: F.aggregate(
            F.slice(equal, s + 1, length), F.lit(0), lambda n, e: n + e)))

    return let(F.zip_with(a, b, lambda x, y: F.coalesce((x == y).cast("int"), F.lit(0))), best)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, rule: Overlap = Overlap(),
                  keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys, item_id, equal_words`` for each document and benchmark item that overlap.

    ``docs`` needs ``text`` and the ``keys``; ``benchmark`` needs ``item_id`` and ``text``.
    NULL or blank texts overlap with nothing, repeated rows are reported once, and an empty
    table on either side gives an empty result.
    """
    seeds = stored(benchmark_seeds(benchmark, rule), "benchmark-seeds")
    flags = F.split(F.lit(",".join(map(str, known_openings(benchmark)))), ",").cast("array<long>")
    hashed = docs.select(*keys, compared_words(F.col("text")).alias("h"))

    def candidates(h: Column) -> Column:
        """Positions where three neighbouring words also stand together in the benchmark."""
        marked = F.transform(openings(h), lambda o, i: F.when(
            F.getbit(F.get(flags, F.shiftright(o, 6)), o.bitwiseAND(63)) == 1, i))
        return F.filter(marked, lambda i: i.isNotNull())

    spots = exploded(hashed, let(F.col("h"), lambda h: F.transform(
        candidates(h), lambda i: seeds_at(h, i, rule.min_overlap))), "s", *keys)
    rows = exploded(spots.select(*keys, "s.seeds", F.col("s.around").alias("around")), F.col("seeds"), "seed",
                    *keys, "around")
    length = F.least(F.col("item_words"), F.lit(rule.min_overlap))
    # The seeds alone are a small table: they thin out the rows before the words are joined.
    known = stored(seeds.select("seed").distinct(), "known-seeds")
    return (rows.join(known, "seed", "left_semi").join(seeds, "seed")
            .withColumn("equal_words", best_agreement(F.col("around"), F.col("item_around"), length))
            .where(F.col("equal_words") * 100 >= length * rule.min_equal_percent)
            .groupBy(*keys, "item_id").agg(F.max("equal_words").alias("equal_words")))


def remove_overlaps(docs: DataFrame, benchmark: DataFrame, rule: Overlap = Overlap()) -> DataFrame:
    """The rows of ``docs`` without benchmark passages, columns unchanged.

    A row is known by its ``doc_id`` and a hash of its text, so a NULL or repeated id does
    not take other documents with it.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
                       F.xxhash64("text").alias("text_hash"), "text")
    found = stored(find_overlaps(rows, benchmark, rule, ("id", "text_hash")).select("id", "text_hash").distinct(),
                   "overlaps")
    return rows.join(found, ["id", "text_hash"], "left_anti").select("row.*")


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark passage, with the item and the best agreement."""
    return find_overlaps(spark.read.parquet(f"{source_dir}/documents.parquet"),
                         spark.read.parquet(f"{source_dir}/benchmark.parquet"))
