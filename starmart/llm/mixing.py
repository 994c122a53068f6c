"""Mix sources of a corpus to target weights by hash thresholds.

Every document has a fixed hash. Words are summed per source and hash bucket; the running
sum shows in which bucket a source's budget ends. Only that boundary bucket is split into
finer ones, level by level, until the threshold is as exact as whole documents allow. A
budget above the source's size repeats documents: those below the threshold are taken once
more than the others. Documents are then filtered by comparing their hash with the
threshold of their source; nothing is sorted, and a rerun takes the same documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.storage import stored
from starmart.llm.text import word_count

# The 48-bit document hash is refined by 12 bits a level.
HASH_BITS, LEVEL_BITS = 48, 12


@dataclass(frozen=True)
class Mix:
    """``weights`` repeat over the sources in code-point order, a NULL source last."""

    weights: tuple[float, ...] = (5, 2, 1)
    total_percent: int = 150
    max_copies: int = 2


def document_hash(doc_id: Column, text: Column) -> Column:
    """A fixed 48-bit number of a document, spread evenly."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    The total is shared by weight. A source is never asked for more than ``max_copies``
    times its size; what it cannot give is shared again by weight among the others, which
    means that all other sources get one common rate per weight. Works on one row per
    source.
    """
    weights = F.array(*[F.lit(float(w)) for w in mix.weights])
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size").cast("double") * mix.max_copies
    weighted = (sources.withColumn("weight", F.get(weights, (F.row_number().over(in_order) - 1) % len(mix.weights)))
                .withColumn("cap", cap))
    by_limit = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * (mix.total_percent / 100.0)
    rated = weighted.withColumn(
        "rate", (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards))
    # The common rate is that of the first source that stays within its limit at its own rate.
    within = F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.col("rate"))
    rate = F.first(within, ignorenulls=True).over(
        by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rated.withColumn("common", rate).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target"))


def hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``copies`` of every document and the hash below which one more is taken.

    Each level reads the documents of the boundary buckets only, already summed by bucket.
    The last boundary bucket is taken when that brings the source nearer its target.
    """
    size, target = F.col("source_size"), F.col("target")
    copies = F.when(size > 0, F.floor(target / size)).otherwise(0).cast("int")
    state = stored(targets.withColumn("copies", copies)
                   .withColumn("left", target - F.col("copies") * size)
                   .withColumn("prefix", F.lit(0).cast("long")), "mix-sources")
    for used in range(LEVEL_BITS, HASH_BITS + 1, LEVEL_BITS):
        shift = HASH_BITS - used
        edge = state.select(F.col("source").alias("s"), F.col("prefix").alias("p"), F.col("left").alias("budget"))
        inside = sizes.join(edge, F.col("source").eqNullSafe(F.col("s"))
                            & (F.shiftright("h", shift + LEVEL_BITS) == F.col("p")))
        buckets = (inside.groupBy("s", F.shiftright("h", shift).alias("bucket"))
                   .agg(F.sum("size").alias("words"), F.first("budget").alias("budget")))
        running = F.coalesce(F.sum("words").over(
            Window.partitionBy("s").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        # The boundary bucket is the last one that begins within the budget.
        boundary = (buckets.withColumn("before", running).where(F.col("before") <= F.col("budget"))
                    .groupBy("s").agg(F.max_by(F.struct("bucket", "before", "words"), "bucket").alias("b")))
        found = F.col("b").isNotNull()
        state = stored(
            state.join(boundary, F.col("source").eqNullSafe(F.col("s")), "left").select(
                "source", "source_size", "target", "copies",
                F.when(found, F.col("left") - F.col("b.before")).otherwise(F.col("left")).alias("left"),
                F.when(found, F.col("b.bucket")).otherwise(F.shiftleft("prefix", LEVEL_BITS)).alias("prefix"),
                F.coalesce("b.words", F.lit(0)).alias("words")), "mix-boundary")
    nearer = (F.col("words") > 0) & (2 * F.col("left") >= F.col("words"))
    # Without budget left not even documents without words are taken once more.
    threshold = F.when(target > F.col("copies") * size, F.col("prefix") + nearer.cast("long")).otherwise(0)
    return state.select("source", "source_size", "target", "copies", threshold.alias("threshold"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, h`` of every document row; size 0 for NULL text."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       document_hash(F.col("doc_id"), F.col("text")).alias("h"))


def planned(docs: DataFrame, mix: Mix = Mix()) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents and the thresholds of all sources."""
    sizes = stored(document_sizes(docs), "mix-sizes")
    return sizes, hash_thresholds(sizes, source_targets(sizes, mix))


def copies_taken(h: Column) -> Column:
    """How often a document with hash ``h`` is taken, given its source's threshold columns."""
    return F.col("copies") + (h < F.col("threshold")).cast("int")


def mix_sources(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The rows of the mixed corpus, columns unchanged, repeated rows written out.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. NULL sources form one source of
    their own. Documents without words cost nothing and follow the threshold like others.
    Equal rows share a hash and are taken or left together. An empty table stays empty.
    """
    _, thresholds = planned(docs, mix)
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("_source"),
                       document_hash(F.col("doc_id"), F.col("text")).alias("_h"))
    taken = rows.join(thresholds, F.col("_source").eqNullSafe(F.col("source"))).withColumn(
        "n", copies_taken(F.col("_h"))).where("n > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("n")))).select("row.*")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source", "text")
    sizes, thresholds = planned(docs)
    limits = thresholds.withColumnRenamed("source", "s")
    return sizes.join(limits, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies_taken(F.col("h"))).alias("taken"))
