"""Sales by time, product and place with all subtotals."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart.functions.decimals import exact_sum
from starmart.operators.cleanse import CLEAN_LINES_SQL
from starmart.plans.star import Star

HIERARCHIES = [("year", "month"), ("category", "sub_category"), ("country", "state")]


def _met_before(part: Column, earlier: Column, hierarchies: list[tuple[str, ...]], some: list[tuple[int, ...]]) -> Column:
    """Bits of the combinations of depths in ``some`` whose group of ``part`` also holds one of the ``earlier`` parts."""
    def shared(other: Column) -> Column:
        bits = []
        for h, levels in enumerate(hierarchies):
            within = [F.lit(sum(1 << i for i, depths in enumerate(some) if depths[h] <= same)).cast("long")
                      for same in range(len(levels) + 1)]
            agree = F.lit(True)
            found = within[0]
            for level, wider in zip(levels, within[1:]):
                agree = agree & other[level].eqNullSafe(part[level])
                found = F.when(agree, wider).otherwise(found)
            bits.append(found)
        return reduce(Column.bitwiseAND, bits)

    return F.aggregate(earlier, F.lit(0).cast("long"), lambda met, other: met.bitwiseOR(shared(other)))


def subtotals(lines: DataFrame, hierarchies: list[tuple[str, ...]] = HIERARCHIES) -> DataFrame:
    """Distinct orders, sales and profit for every combination of levels of the hierarchies.

    Each hierarchy is taken down to any of its levels or not at all; columns not taken are NULL.

    The lines are read once and brought together by order. An order counts once in each group that it
    touches: with the first of its parts that lies there. So each part only notes for which combinations it is
    the first, and is added up by the lowest levels before any subtotal is formed. No task holds
    more than its lines and one row per lowest-level group.
    """
    columns = [c for levels in hierarchies for c in levels]
    depths = list(product(*[range(len(levels) + 1) for levels in hierarchies]))
    measures = [exact_sum("sales", 4).alias("sales"), exact_sum("profit", C.MEAN_SCALE).alias("profit")]
    parts = (lines.repartition("order_id").groupBy("order_id", *columns).agg(*measures)
             .groupBy("order_id").agg(F.collect_list(F.struct(*columns, "sales", "profit")).alias("parts")))
    # A long holds the bits of 63 combinations.
    words = [depths[at:at + 63] for at in range(0, len(depths), 63)]
    noted = F.transform("parts", lambda part, at: F.struct(part.alias("part"), *[
        _met_before(part, F.slice("parts", 1, at), hierarchies, some).alias(f"met_{w}") for w, some in enumerate(words)]))
    lowest = (parts.select(F.explode(noted).alias("_p")).select("_p.part.*", *[f"_p.met_{w}" for w in range(len(words))])
              .groupBy(*columns).agg(*measures, *[
                  F.count_if(F.col(f"met_{i // 63}").bitwiseAND(F.lit(1 << i % 63).cast("long")) == 0).alias(f"orders_{i}")
                  for i in range(len(depths))]))
    groups = []
    for i, taken in enumerate(depths):
        some = {c for levels, depth in zip(hierarchies, taken) for c in levels[:depth]}
        groups.append(F.struct(F.lit(i).alias("_set"), *[
            (F.col(c) if c in some else F.lit(None).cast(lines.schema[c].dataType)).alias(c) for c in columns],
            F.col(f"orders_{i}").alias("orders")))
    return (lowest.select("sales", "profit", F.explode(F.array(*groups)).alias("_g")).select("sales", "profit", "_g.*")
            .groupBy("_set", *columns).agg(
                F.sum("orders").alias("order_count"), exact_sum("sales", 4).cast(C.SALES_TOTAL_TYPE).alias("total_sales"),
                exact_sum("profit", C.MEAN_SCALE).cast(C.PROFIT_TOTAL_TYPE).alias("total_profit")).drop("_set"))


def sales_cube(star: Star) -> DataFrame:
    """Subtotals of the fact over year and month, category and subcategory, country and state."""
    lines = (star.sales_fact.select("order_date_id", "prod_id", "geo_id", "order_id", "sales", "profit")
             .join(star.calendar_dim.select(F.col("dateid").alias("order_date_id"), "year", "month"), "order_date_id")
             .join(star.product_dim.select("prod_id", "category", "sub_category"), "prod_id")
             .join(star.geo_dim.select("geo_id", "country", "state"), "geo_id"))
    return subtotals(lines)


# Reference SQL (DuckDB): the same subtotals of the clean lines.
SALES_CUBE_SQL = CLEAN_LINES_SQL + """
SELECT year, month, category, sub_category, country, state, count(DISTINCT order_id) AS order_count,
       CAST(sum(sales) AS DECIMAL(38,4)) AS total_sales, CAST(sum(profit) AS DECIMAL(38,16)) AS total_profit
FROM (SELECT *, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
             subcategory AS sub_category FROM clean)
GROUP BY ROLLUP (year, month), ROLLUP (category, sub_category), ROLLUP (country, state)
HAVING count(*) > 0"""
