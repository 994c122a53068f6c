"""Monthly incremental loads into an existing star.

Clean lines are split into batches by the UTC calendar month of ``loaded_at`` and merged
oldest first. For every dimension a batch's new members get keys ``max + 1, max + 2, ...``
in ascending natural-key order; members already present keep their keys. A customer's name
is overwritten by the name on its highest-``row_id`` line in each batch that contains it.
Each batch's fact lines are appended with the keys of their members.

Months that wait together are merged in one pass, up to ``MONTHS_PER_COMMIT`` of them: ordering new
members by their first month, then by natural key, gives the keys that merging the months one by
one would give, and the name from the latest month is the one that would be left.

State lies under a root folder: dimension versions and fact slices in a new folder for each pass, and
one ``commits`` row for each merged month, which names that folder and the versions of all tables. The
rows of a pass are written together, so all its tables count or none. A rerun merges only lines that the fact
does not hold yet, and a run stopped part-way resumes at the first month without a commit.

:func:`final_customer_dim` states the end result in one step; tests check that the two agree.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart import contracts as C
from starmart.functions.dates import date_key, utc_month
from starmart.operators.cleanse import CLEAN_LINES_SQL
from starmart.operators.joins import lookup, sent_if_few
from starmart.operators.keys import assign_keys
from starmart.session import scratch_path
from starmart.sources.storage import write_new

# Natural key columns of each dimension as they appear on a clean line, and in the table.
DIMENSIONS = {
    "shipping_dim": ("ship_id", [("ship_mode", "shipping_mode")]),
    "customer_dim": ("cust_id", [("customer_id", "customer_id")]),
    "geo_dim": ("geo_id", [("country", "country"), ("city", "city"), ("state", "state"),
                           ("postal_code", "postal_code")]),
    "product_dim": ("prod_id", [("product_id", "product_id"), ("product_name", "product_name"),
                                ("category", "category"), ("subcategory", "sub_category"),
                                ("segment", "segment")]),
}
BATCH = "_batch"
MONTHS_PER_COMMIT = 24


def with_batches(clean: DataFrame) -> DataFrame:
    """Clean lines with their batch: the first day of the UTC month of ``loaded_at``."""
    return clean.withColumn(BATCH, utc_month(F.col("loaded_at")))


def final_customer_dim(clean: DataFrame) -> DataFrame:
    """The customer dimension after merging every monthly batch, in one grouped pass."""
    lines = with_batches(clean)
    members = lines.groupBy("customer_id").agg(
        F.min(BATCH).alias("_first"),
        F.max_by("customer_name", F.struct(BATCH, "row_id")).alias("customer_name"))
    keyed = assign_keys(members, ["_first", "customer_id"], "cust_id").table
    return keyed.select("cust_id", "customer_id", "customer_name")


class IncrementalLoader:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/commits")
        except AnalysisException:
            return None

    def committed(self) -> list[dict]:
        """Committed batches in order (one small row each) with their dimension versions and maxima."""
        commits = self._commits()
        return [] if commits is None else [r.asDict() for r in commits.orderBy("number").collect()]

    def _path(self, name: str, attempt: str) -> str:
        return f"{self.root}/{name}/attempt={attempt}"

    def load(self, clean: DataFrame, months_per_commit: int = MONTHS_PER_COMMIT) -> None:
        """Merge the lines of ``clean`` that the fact does not hold yet, oldest month first.

        A month that was merged before gets a further batch when more of its lines arrive.
        """
        loaded = self.sales_fact().select(F.col("sales_id").alias("row_id"))
        path = scratch_path(self.spark, "new-lines")
        # One folder for each month, so that a pass reads its own months only.
        write_new(with_batches(clean).join(loaded, "row_id", "left_anti"), path, partition_by=[BATCH])
        months = [r[0] for r in self.spark.read.schema(f"{BATCH} date").parquet(path).distinct().orderBy(BATCH).collect()]
        done = self.committed()
        state = done[-1] if done else None
        for at in range(0, len(months), months_per_commit):
            some = months[at:at + months_per_commit]
            lines = self.spark.read.schema(with_batches(clean).schema).parquet(path)
            state = self.merge(lines.where(F.col(BATCH).between(F.lit(some[0]), F.lit(some[-1]))), some, state)

    def merge(self, lines: DataFrame, months: list[dt.date], state: dict | None) -> dict:
        """Merge the lines of some months after the commit ``state`` and record the months."""
        attempt = uuid.uuid4().hex
        marker: dict = {"attempt": attempt}
        dims = {}
        for name, (key, pairs) in DIMENSIONS.items():
            cols = [dim_col for _, dim_col in pairs]
            attrs = [F.min(BATCH).alias("_first")]
            if name == "customer_dim":
                attrs.append(F.max_by("customer_name", F.struct(BATCH, "row_id")).alias("customer_name"))
            members = lines.groupBy(*[F.col(line_col).alias(dim_col) for line_col, dim_col in pairs]).agg(*attrs)
            previous_path = state[f"{name}_path"] if state else None
            top = state[f"{name}_max"] if state else 0
            previous = (self.spark.read.parquet(previous_path) if previous_path
                        else self.spark.createDataFrame([], C.STAR_SCHEMAS[name]))
            known = previous.select(*cols)
            match = reduce(lambda a, b: a & b, [members[c].eqNullSafe(known[c]) for c in cols])
            keyed = assign_keys(members.join(known, match, "left_anti"), ["_first", *cols], key, start_after=top)
            merged = previous
            if name == "customer_dim":
                latest = members.select("customer_id", F.col("customer_name").alias("_latest"))
                merged = (previous.join(latest, "customer_id", "left")
                          .select("cust_id", "customer_id", F.coalesce("_latest", "customer_name").alias("customer_name")))
            if keyed.rows or name == "customer_dim":
                previous_path = self._path(name, attempt)
                write_new(merged.unionByName(keyed.table.select(*previous.columns)), previous_path)
            marker |= {f"{name}_path": previous_path, f"{name}_max": top + keyed.rows}
            dims[name] = self.spark.read.parquet(previous_path)
        self._append_facts(lines, dims, attempt)
        first = state["number"] + 1 if state else 1
        rows = [marker | {"number": first + i, "batch": month} for i, month in enumerate(months)]
        self.spark.createDataFrame(rows).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return rows[-1]

    def _append_facts(self, lines: DataFrame, dims: dict[str, DataFrame], attempt: str) -> None:
        j = lines
        for name, (key, pairs) in DIMENSIONS.items():
            members = sent_if_few(dims[name].select("customer_id", key)) if name == "customer_dim" else dims[name]
            j = lookup(j, members, pairs, [key], null_safe=("postal_code",))
        fact = j.select(
            F.col("row_id").alias("sales_id"), "cust_id",
            date_key(F.col("order_date")).alias("order_date_id"),
            date_key(F.col("ship_date")).alias("ship_date_id"),
            "prod_id", "ship_id", "geo_id", "order_id", "sales", "profit", "quantity", "discount", BATCH)
        write_new(fact, self._path("sales_fact", attempt), partition_by=[BATCH])

    def customer_dim(self) -> DataFrame:
        """The customer dimension after the last committed batch."""
        done = self.committed()
        if not done:
            return self.spark.createDataFrame([], C.CUSTOMER_DIM)
        return self.spark.read.parquet(done[-1]["customer_dim_path"]).select(
            "cust_id", "customer_id", "customer_name")

    def sales_fact(self) -> DataFrame:
        """Fact lines of committed batches."""
        attempts = sorted({r["attempt"] for r in self.committed()})
        slices = [self.spark.read.parquet(self._path("sales_fact", a)).select(*C.SALES_FACT.names) for a in attempts]
        return reduce(DataFrame.unionByName, slices, self.spark.createDataFrame([], C.SALES_FACT))


# Reference SQL (DuckDB): the customer dimension after the last monthly batch.
INCREMENTAL_STAR_LOAD_SQL = CLEAN_LINES_SQL + """,
batched AS (SELECT *, date_trunc('month', timezone('UTC', loaded_at)) AS batch FROM clean),
members AS (SELECT customer_id, min(batch) AS first_batch,
                   arg_max(customer_name, {'b': batch, 'r': row_id}) AS customer_name
            FROM batched GROUP BY customer_id)
SELECT row_number() OVER (ORDER BY first_batch, customer_id) AS cust_id, customer_id, customer_name
FROM members"""
