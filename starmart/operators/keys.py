"""Dense, repeatable surrogate keys.

Keys are ``start_after + 1 .. start_after + n`` in ascending natural-key order (code point
order for text, NULLs first), so they depend only on the set of natural keys, never on
row order, file layout or partition count.

The members are range-partitioned by their natural key and sorted within each partition, so
partition ``i`` holds a contiguous slice of the global order. The tagged members are written
to shared storage so the sampled range boundaries cannot change between passes, even when
tasks are retried. The slice sizes (one number per partition) give each partition's
starting offset, and a member's key is that offset plus its position in the partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.storage import stored


@dataclass
class Keyed:
    """Members with their key column first, and the number of members."""

    table: DataFrame
    rows: int


def _order(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def assign_keys(members: DataFrame, key_cols: list[str], key_name: str, start_after: int = 0) -> Keyed:
    """Number ``members`` (each natural key once; other columns carried along)."""
    rest = list(members.columns)
    tagged = stored(members.repartitionByRange(*_order(key_cols))
                    .sortWithinPartitions(*_order(key_cols))
                    .withColumn("_part", F.spark_partition_id())
                    .withColumn("_pos", F.monotonically_increasing_id()), "keys")
    # One small row per partition reaches the driver: its size and first position.
    slices = sorted(tagged.groupBy("_part").agg(F.count("*").alias("n"), F.min("_pos").alias("first"))
                    .collect())
    parts = 1 + max((r["_part"] for r in slices), default=0)
    shift = [0] * parts
    seen = 0
    for r in slices:
        shift[r["_part"]] = seen - r["first"]
        seen += r["n"]
    per_part = F.element_at(F.array(*[F.lit(s).cast("long") for s in shift]), F.col("_part") + 1)
    key = (F.lit(start_after) + F.col("_pos") + per_part + 1).cast("long")
    return Keyed(tagged.select(key.alias(key_name), *rest), seen)


def extend_keys(members: DataFrame, key_cols: list[str], key_name: str, known: DataFrame) -> DataFrame:
    """``known`` keys (``key_name, *key_cols``) and further ones for members that are not among them.

    Known members keep their keys, also those that ``members`` lacks, so that a key never
    changes its member. New ones count on from the largest known key in natural-key order. NULL
    equals NULL.
    """
    known = known.select(key_name, *key_cols)
    same = reduce(lambda a, b: a & b, [members[c].eqNullSafe(known[c]) for c in key_cols])
    new = members.select(*key_cols).join(known, same, "left_anti")
    top = known.agg(F.max(key_name)).first()[0] or 0
    return known.unionByName(assign_keys(new, key_cols, key_name, start_after=top).table)


def surrogate_keys(values: DataFrame, key_cols: list[str], key_name: str) -> DataFrame:
    """Keys 1..n for the distinct natural keys in ``values``: ``(*key_cols, key_name)``."""
    keyed = assign_keys(values.select(*key_cols).distinct(), key_cols, key_name).table
    return keyed.select(*key_cols, key_name)
