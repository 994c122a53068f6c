"""Delete later copies of repeated runs of lines.

Each text is a sequence of line ids. Prefix doubling sorts all suffixes of these sequences:
starting from the rank of one line, the rank of a longer prefix follows from the ranks of
two shorter ones that cover it. Suffixes of equal rank share a common prefix and form one
interval of the suffix array. All members of an interval but the first in document order
begin a later copy; overlapping ones join up to whole repeated runs. Prefixes of ``min_lines``
lines always count, shorter ones when they hold more than ``max_short_words`` words, so that
a long passage on one line is found too. Longer prefixes would not change which lines that
covers, so the ranking ends at ``min_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.storage import stored
from starmart.llm.text import WHITE_SPACE, exploded, word_count
from starmart.operators.keys import assign_keys

MIN_LINES = 3
# A run of fewer lines counts as a repeat when it holds more words than this.
MAX_SHORT_WORDS = 50
_PLACE = ["id", "text_hash", "line"]


def text_lines(text: Column) -> Column:
    """Lines that hold a word, as ``(line, number, words, a, b)`` with a 96-bit hash of the line."""
    numbered = F.transform(F.split(text, "\n"), lambda x, i: F.when(
        F.btrim(x, F.lit(WHITE_SPACE)) != "", F.struct(
            i.alias("number"), word_count(x).alias("words"), F.xxhash64(x).alias("a"), F.hash(x).alias("b"))))
    return F.transform(F.filter(numbered, lambda x: x.isNotNull()), lambda x, i: F.struct(
        i.alias("line"), x["number"].alias("number"), x["words"].alias("words"), x["a"].alias("a"), x["b"].alias("b")))


def _ranked(rows: DataFrame, keys: list[str], purpose: str) -> DataFrame:
    """Rows whose ``keys`` occur more than once, with the rank of the keys as ``rank``.

    Keys are counted before they are ranked, so a very common line is one row in the
    ranking. A suffix whose prefix is unique is in no repeat and is left out.
    """
    repeated = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys)
    ranks = stored(assign_keys(repeated, keys, "rank").table, purpose)
    return stored(rows.join(ranks, keys).select(*_PLACE, "words", "last_words", "rank"), purpose)


def suffix_intervals(lines: DataFrame, min_lines: int = MIN_LINES, max_short_words: int = MAX_SHORT_WORDS) -> DataFrame:
    """``id, text_hash, line, length, rank``: suffixes that share ``length`` lines, by rank.

    There are intervals of ``min_lines`` lines, and of fewer if these hold more than
    ``max_short_words`` words.
    """
    def interval(suffixes: DataFrame, length: int) -> DataFrame:
        long_enough = suffixes if length == min_lines else suffixes.where(F.col("words") > max_short_words)
        return long_enough.select(*_PLACE, F.lit(length).alias("length"), "rank")

    suffixes = _ranked(lines.withColumn("last_words", F.col("words")), ["a", "b"], "line-ranks")
    found = interval(suffixes, 1)
    ahead = Window.partitionBy("id", "text_hash").orderBy("line").rangeBetween(1, 1)
    for length in range(2, min_lines + 1):
        # The prefix one line further on overlaps this one in all but its last line.
        pairs = suffixes.withColumn("after", F.max(F.struct("rank", "last_words")).over(ahead)).where("after IS NOT NULL")
        suffixes = _ranked(pairs.select(
            *_PLACE, (F.col("words") + F.col("after.last_words")).alias("words"), F.col("after.last_words").alias("last_words"),
            F.col("rank").alias("half"), F.col("after.rank").alias("next")), ["half", "next"], "run-ranks")
        found = found.union(interval(suffixes, length))
    return found


def repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, max_short_words: int = MAX_SHORT_WORDS) -> DataFrame:
    """``id, text_hash, removed``: numbers of the lines in later copies, for texts with any."""
    # Only hashes of lines are shuffled; copies of a row give the same places and count once.
    lines = exploded(docs, text_lines(F.col("text")), "l", "id", "text_hash").select("id", "text_hash", "l.*")
    lines = stored(lines.dropDuplicates(_PLACE), "lines")
    members = suffix_intervals(lines, min_lines, max_short_words)
    first = members.groupBy("length", "rank").agg(F.min(F.struct(*_PLACE)).alias("first"))
    # Joined by place, not by rank: a run with very many copies does not meet in one task.
    later = members.join(first.select("length", "first.*"), ["length", *_PLACE], "left_anti")
    covered = later.select("id", "text_hash", F.explode(F.sequence(
        F.col("line"), F.col("line") + F.col("length") - 1)).alias("line")).distinct()
    return lines.join(covered, _PLACE).groupBy("id", "text_hash").agg(F.collect_set("number").alias("removed"))


def remove_repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES,
                         max_short_words: int = MAX_SHORT_WORDS) -> DataFrame:
    """``doc_id, text, n_lines, n_removed`` of every document row, later copies deleted.

    A run has at least ``min_lines`` lines with a word, or fewer with more than
    ``max_short_words`` words, and is compared without the blank lines between its lines;
    those stay. The copy with the smallest ``doc_id`` (NULL first), and within a document the
    earliest, is kept. Rows equal in id and text are treated alike.
    NULL texts stay NULL with 0 lines.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("id"), F.xxhash64("text").alias("text_hash"))
    removed = stored(repeated_lines(rows.where("text IS NOT NULL"), min_lines, max_short_words), "removed-lines")
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("removed", i)), "\n")
    # Merged at every size, so that a run over part of a corpus shows the plan for all of it.
    return rows.join(removed.hint("merge"), ["id", "text_hash"], "left").select(
        "doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0)).cast("long").alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text of every document without later copies of repeated line runs."""
    return remove_repeated_runs(spark.read.parquet(f"{source_dir}/documents.parquet"))
