"""One agreed spelling for values that differ only in case, white space or Unicode form."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart.operators.cleanse import CLEAN_LINES_SQL

ATTRIBUTES = ["ship_mode", "segment", "country", "state", "city", "customer_name"]


def _tidy_udf():
    """NFC form without outer white space, inner runs as one space; local, so that it ships by value."""
    import unicodedata

    def tidy(values: pd.Series) -> pd.Series:
        return values.map(lambda t: None if t is None else " ".join(unicodedata.normalize("NFC", t).split()))

    return F.pandas_udf(tidy, "string")


def replaced_values(lines: DataFrame, attributes: list[str] = ATTRIBUTES) -> DataFrame:
    """``attribute, value, new_value`` for every value whose member is mostly spelled otherwise.

    Values whose tidy forms are equal in lower case are one member, and its spelling is the
    tidy form that most lines carry; ties go to the first in code-point order. Lines are counted per
    distinct value before anything else, so even a value on most lines is a single row here.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes]))
    values = (lines.select(cells.alias("_m")).select("_m.*").where("value IS NOT NULL")
              .groupBy("attribute", "value").agg(F.count("*").alias("lines"))
              .withColumn("tidy", _tidy_udf()("value")).withColumn("member", F.lower("tidy")))
    spelled = values.groupBy("attribute", "member", "tidy").agg(F.sum("lines").alias("lines"))
    usual = (spelled.groupBy("attribute", "member")
             .agg(F.min(F.struct((-F.col("lines")).alias("n"), "tidy")).alias("_first"))
             .select("attribute", "member", F.col("_first.tidy").alias("new_value")))
    return (values.join(usual, ["attribute", "member"]).where("value != new_value")
            .select("attribute", "value", "new_value"))


def conform(lines: DataFrame, replaced: DataFrame, attributes: list[str] = ATTRIBUTES) -> DataFrame:
    """The lines with every replaced value in its agreed spelling; all other columns stay."""
    out = lines
    for name in attributes:
        new = replaced.where(F.col("attribute") == name).select(F.col("value").alias("_old"), F.col("new_value").alias("_new"))
        out = out.join(new, out[name] == F.col("_old"), "left").withColumn(name, F.coalesce("_new", name)).drop("_old", "_new")
    return out.select(*lines.columns)


def _spelling_ctes(attribute: str) -> str:
    tidy = f"trim(regexp_replace(nfc_normalize({attribute}), '\\s+', ' ', 'g'))"
    return f""",
{attribute}_spelled AS (SELECT lower({tidy}) AS member, {tidy} AS tidy, count(*) AS n FROM clean GROUP BY ALL),
{attribute}_usual AS (SELECT member, tidy FROM {attribute}_spelled
  QUALIFY row_number() OVER (PARTITION BY member ORDER BY n DESC, tidy) = 1)"""


def _conformed_column(name: str) -> str:
    tidy = f"trim(regexp_replace(nfc_normalize(c.{name}), '\\s+', ' ', 'g'))"
    return f"(SELECT tidy FROM {name}_usual WHERE member = lower({tidy})) AS {name}" if name in ATTRIBUTES else f"c.{name}"


# Reference SQL (DuckDB): clean lines in the spelling that most lines of each member carry.
CONFORM_ORDERS_SQL = (CLEAN_LINES_SQL + "".join(map(_spelling_ctes, ATTRIBUTES))
                      + f"\nSELECT {', '.join(map(_conformed_column, [*C.ORDER_COLUMNS, 'loaded_at']))} FROM clean c")
