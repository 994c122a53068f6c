"""Quality rules: structural counts plus a likelihood ratio of trusted against raw text.

Two multinomial models over hashed word unigrams and bigrams are counted in one pass: one
over all documents, one over a trusted target set. Runs of punctuation are words of their own
there, so the same marks count as the same sign of junk on whatever word they hang. A document's score is the mean log
ratio of the two over its n-grams, so length does not matter; documents at or above a fixed
threshold are kept. Everything is DataFrame expressions: the models are one aggregated
table of ``2**bucket_bits`` rows, whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.text import ARRAY_END, TOKEN, WHITE_SPACE, exploded, let, words

SYMBOLS = "#*$%&|<>"



@dataclass(frozen=True)
class QualityRules:
    """Parameters of the rules; the defaults are meant for production corpora."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bucket_bits: int = 14
    # Trusted documents used for the target model: the first ones by hashed id.
    max_trusted: int = 20_000
    smoothing: float = 1.0
    min_score: float = -0.05


def repeated_positions(values: Column) -> Column:
    """Ascending positions of the numbers that occur twice or more in an array.

    A few repeated numbers are looked up one by one; with many, numbers and positions are
    sorted together, which costs more per element but does not grow with their count.
    """
    def same(s: Column, k: Column, x: Column) -> Column:
        return F.coalesce(F.get(s, k) == x, F.lit(False))

    def by_pairs() -> Column:
        pairs = F.sort_array(F.transform(values, lambda v, i: F.struct(v.alias("v"), i.alias("i"))))
        found = let(pairs, lambda s: F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["v"] == x["v"], F.lit(False))
                                              | F.coalesce(F.get(s, k + 1)["v"] == x["v"], F.lit(False))))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def by_lookup(repeated: Column) -> Column:
        marked = F.transform(values, lambda v, i: F.when(F.array_contains(repeated, v), i))
        return F.filter(marked, lambda i: i.isNotNull())

    repeated = let(F.sort_array(values), lambda s: F.array_distinct(F.filter(s, lambda x, k: same(s, k - 1, x))))
    return let(repeated, lambda r: F.when(F.size(r) <= 24, by_lookup(r)).otherwise(by_pairs()))


def repeated_words(hashes: Column) -> Column:
    """Words covered by a 3-word window that occurs twice or more, given the words' hashes.

    Windows are compared by 64-bit hash within one text. Texts without a repeated window
    skip the sort.
    """
    windows = F.zip_with(
        F.zip_with(hashes, F.slice(hashes, 2, ARRAY_END), lambda a, b: F.shiftleft(a, 1).bitwiseXOR(b)),
        F.slice(hashes, 3, ARRAY_END), lambda ab, c: F.xxhash64(ab, c))

    def covered(w: Column) -> Column:
        """Each start covers three words, less the overlap with the start before it."""
        return F.aggregate(
            let(w, repeated_positions), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
            lambda acc: acc["n"])

    # zip_with pads the shorter array, so the last two pairs are no windows.
    whole = F.slice(windows, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
    return let(whole, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)).cast("long")


def text_counts(text: Column, hashes: Column) -> dict[str, Column]:
    """The structural counts of one text; all 0 for NULL or blank text."""
    text = F.coalesce(text, F.lit(""))
    with_word = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    repeats = let(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return {
        "n_words": F.size(hashes).cast("long"),
        "word_chars": F.length(F.translate(text, WHITE_SPACE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": repeats.cast("long"),
        "n_repeat_words": repeated_words(hashes),
    }


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of every word, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def token_hashes(text: Column) -> Column:
    """A 64-bit hash of every word and every run of punctuation, in order."""
    tokens = F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))
    return F.coalesce(F.transform(tokens, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def ngram_buckets(hashes: Column, bits: int) -> Column:
    """Buckets of the words, and of each pair of neighbours, by the top bits of their hashes.

    The last word has no neighbour; its pair counts as one with the end of the text.
    """
    pairs = F.zip_with(hashes, F.slice(hashes, 2, ARRAY_END),
                       lambda a, b: F.shiftrightunsigned(F.shiftleft(a, 1).bitwiseXOR(F.coalesce(b, F.lit(0))), 64 - bits))
    return F.concat(F.transform(hashes, lambda h: F.shiftrightunsigned(h, 64 - bits)), pairs)


def trusted_ids(labels: DataFrame, rules: QualityRules) -> DataFrame:
    """Ids labelled good and not toxic, at most ``max_trusted``, chosen by hashed id."""
    good = labels.where((F.col("quality") == 1) & (F.col("toxic") == 0) & F.col("doc_id").isNotNull())
    return (good.select(F.col("doc_id").cast("long").alias("trusted_id")).distinct()
            .orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(rules.max_trusted))


def likelihood_ratios(docs: DataFrame, labels: DataFrame, rules: QualityRules) -> list[float]:
    """Log ratio of target to raw probability for every n-gram bucket.

    Raw counts cover every document. Only ``2**bucket_bits`` aggregated rows reach the driver.
    """
    # At most max_trusted ids are broadcast.
    trusted = F.broadcast(trusted_ids(labels, rules))
    rows = (docs.select(F.col("doc_id").cast("long").alias("trusted_id"), F.col("text").alias("t"))
             .join(trusted.withColumn("is_trusted", F.lit(1)), "trusted_id", "left")
             .select(F.coalesce("is_trusted", F.lit(0)).alias("is_trusted"), "t"))
    grams = exploded(rows, ngram_buckets(token_hashes(F.col("t")), rules.bucket_bits), "bucket", "is_trusted")
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("is_trusted").alias("target"))
    buckets = 2**rules.bucket_bits
    raw, target = [0] * buckets, [0] * buckets
    for row in counts.collect():
        raw[row["bucket"]], target[row["bucket"]] = row["raw"], row["target"]
    if not sum(target):
        return [0.0] * buckets
    return _log_ratios(target, raw, rules.smoothing)


def _log_ratios(target: list[int], raw: list[int], smoothing: float) -> list[float]:
    """Both models are smoothed towards the raw distribution, so unseen buckets score near 0."""
    import math

    n_raw, n_target, size = sum(raw), sum(target), len(raw)
    prior = [(r + 1) / (n_raw + size) for r in raw]
    weight = smoothing * size
    return [math.log((t + weight * p) / (n_target + weight)) - math.log(p) for t, p in zip(target, prior)]


def score_quality(docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Every document row with a ``quality`` struct of counts, score and verdict.

    ``docs`` needs ``doc_id`` and ``text`` and keeps all its columns; a column already named
    ``quality`` is replaced. ``labels`` needs ``doc_id``, ``quality`` and ``toxic``. NULL and
    blank texts have counts of 0, score 0 and fail the word minimum. Repeated rows are each
    judged alike. Without any trusted document all scores are 0, and only the structural
    rules decide. Empty tables give an empty result.
    """
    ratios = likelihood_ratios(docs, labels, rules)
    table = F.split(F.lit(",".join(repr(x) for x in ratios)), ",").cast("array<double>")
    hashes = F.col("_hashes")

    def score(tokens: Column) -> Column:
        total = F.aggregate(ngram_buckets(tokens, rules.bucket_bits), F.lit(0.0),
                            lambda acc, b: acc + F.get(table, b.cast("int")))
        return F.when(F.size(tokens) > 0, total / (2 * F.size(tokens))).otherwise(0.0)

    counts = text_counts(F.col("text"), hashes)
    # The row travels as one column, so its own column names cannot clash with those used here.
    scored = (docs.select(F.struct("*").alias("_row"), "text")
              .withColumn("_hashes", word_hashes(F.col("text")))
              .withColumn("_counts", F.struct(*[c.alias(k) for k, c in counts.items()]))
              .withColumn("_score", let(token_hashes(F.col("text")), score)))
    c = F.col("_counts")
    failed = (c["n_words"] < rules.min_words) | (
        100 * c["n_repeat_words"] > rules.max_repeat_percent * c["n_words"])
    return scored.select(*[F.col("_row")[name].alias(name) for name in docs.columns if name != "quality"], F.struct(
        *[c[k].alias(k) for k in counts], failed.alias("base_failed"), F.col("_score").alias("score"),
        (~failed & (F.col("_score") >= rules.min_score)).alias("kept")).alias("quality"))


def keep_good(docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    verdict = score_quality(docs.select(F.struct("*").alias("row"), "doc_id", "text"), labels, rules)
    # A plain filter would be pushed down and compute every count anew for each use.
    return exploded(verdict, F.when(F.col("quality.kept"), F.array("row")), "kept_row").select("kept_row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, score and verdict of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return score_quality(docs, labels).select(
        "doc_id", *[F.col(f"quality.{k}").alias(k) for k in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")])
