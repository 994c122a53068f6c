"""Fact lines by the value of a dimension, read from the layout that serves all keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.cleanse import CLEAN_LINES_SQL
from starmart.operators.fact import FACT_SALES_SQL
from starmart.plans.star import StarBuild

# Each lookup's dimension, its key in the fact, and its wanted columns with their names on a line.
LOOKUPS = {
    "customer": ("customer_dim", "cust_id", {"customer_id": "customer_id"}),
    "product": ("product_dim", "prod_id", {"product_id": "product_id"}),
    "shipping": ("shipping_dim", "ship_id", {"shipping_mode": "ship_mode"}),
    "place": ("geo_dim", "geo_id", {"city": "city", "state": "state"}),
}


def find_lines(build: StarBuild, lookup: str, **wanted: str) -> DataFrame:
    """Fact lines whose dimension row carries the ``wanted`` values, for one of ``LOOKUPS``.

    The keys of these members are looked up first: one customer or shipping mode, the variants of
    one product, the postal codes of one place. As plain values they reach the Parquet
    reader, which skips the row groups without them.
    """
    name, key, columns = LOOKUPS[lookup]
    if set(wanted) != set(columns):
        raise ValueError(f"a lookup by {lookup} needs {', '.join(columns)}")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v)) for c, v in wanted.items()])
    keys = [r[0] for r in getattr(build, name).where(same).select(key).collect()]
    return build.keyed_fact.where(F.col(key).isin(keys))


def lines_like_the_first(build: StarBuild) -> DataFrame:
    """One lookup of each kind, for the values of the clean line with the lowest ``row_id``.

    A line that several lookups find appears once for each. Without clean lines there are no rows.
    """
    line = build.clean.orderBy("row_id").limit(1).collect()
    found = [find_lines(build, lookup, **{c: line[0][on_line] for c, on_line in columns.items()})
             .select(F.lit(lookup).alias("lookup"), "*") for lookup, (_, _, columns) in LOOKUPS.items() if line]
    return reduce(DataFrame.unionByName, found or [build.keyed_fact.select(F.lit("").alias("lookup"), "*").limit(0)])


# Reference SQL (DuckDB): the same lookups as filters of the whole fact.
FACT_KEY_LOOKUPS_SQL = f"""WITH fact AS ({FACT_SALES_SQL}),
lines AS ({CLEAN_LINES_SQL} SELECT * FROM clean),
wanted AS (SELECT * FROM lines ORDER BY row_id LIMIT 1),
found AS (
""" + "\nUNION ALL ".join(
    f"SELECT '{lookup}' AS lookup, l.row_id FROM lines l JOIN wanted USING ({', '.join(columns.values())})"
    for lookup, (_, _, columns) in LOOKUPS.items()) + """)
SELECT lookup, fact.* FROM found JOIN fact ON fact.sales_id = found.row_id"""
