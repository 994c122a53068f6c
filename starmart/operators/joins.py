"""Dimension lookups.

Dimensions are read from Parquet, so Spark knows their size and broadcasts those within
``spark.sql.autoBroadcastJoinThreshold``; the others are shuffled joins whose skewed
partitions adaptive execution splits. Tables of few narrow rows are broadcast beyond that threshold, since
a shuffle of whole order lines costs far more than they do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows with an id and hardly more, as a table that every executor holds: some 200 MB.
FEW_ROWS = 3_000_000


def sent_if_few(rows: DataFrame) -> DataFrame:
    """A stored table of narrow rows, broadcast in joins unless it has too many rows for that."""
    return F.broadcast(rows) if rows.count() <= FEW_ROWS else rows


def lookup(left: DataFrame, dim: DataFrame, pairs: list[tuple[str, str]], take: list[str],
           null_safe: tuple[str, ...] = (), how: str = "left") -> DataFrame:
    """Join ``left`` to ``dim`` on ``(left_col, dim_col)`` pairs and add the ``take`` columns.

    Columns of ``left`` named in ``null_safe`` match NULL to NULL.
    """
    renamed = dim.select(*take, *[F.col(d).alias(f"_k_{i}") for i, (_, d) in enumerate(pairs)])
    conds = [
        left[l].eqNullSafe(renamed[f"_k_{i}"]) if l in null_safe else left[l] == renamed[f"_k_{i}"]
        for i, (l, _) in enumerate(pairs)
    ]
    joined = left.join(renamed, reduce(lambda a, b: a & b, conds), how)
    return joined.drop(*[f"_k_{i}" for i in range(len(pairs))])
