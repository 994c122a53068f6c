"""Continuous ingestion of order lines and CSV files with Structured Streaming.

A file stream feeds ``foreachBatch``. Each micro-batch is staged like a batch load and
then judged against everything committed by earlier micro-batches, so repeats and
replays are caught whatever the batch boundaries:

* a ``row_id`` seen before (accepted, quarantined or removed) never enters again;
* a line whose content equals an accepted line is a replay of it;
* inside the micro-batch, the lowest ``row_id`` of equal lines stays.

Earlier lines are remembered by id and SHA-256 of their content, in partitions by month of ordering.
Copies and replays carry the order date of their original, so a micro-batch reads the months
that its own lines were ordered in and no others, and never the accepted lines themselves.

Outputs go to ``<root>/<table>/batch_id=<n>/attempt=<id>`` folders, written fresh by each
attempt, and a micro-batch counts only once its row in ``<root>/commits`` exists. Spark
re-runs an unfinished micro-batch with the same id after a restart; a committed one is
skipped, an uncommitted attempt is ignored by readers. The stream's own checkpoint (under
the root) records which files were read, so a restart resumes without loss or repeats.

Running report totals (per shipping mode, per city) are kept the same way: each
micro-batch writes the new totals as its own version, so a report is one small read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart import contracts as C
from starmart.functions.decimals import exact_sum, mean_half_up
from starmart.operators import staging as ST
from starmart.operators.cleanse import content_digest, without_replays
from starmart.session import checkpoint_dir
from starmart.sources.csv_feed import stage_feed
from starmart.sources.storage import stored

# Input that one micro-batch takes on at most, unless a number of files is given.
MAX_BATCH_BYTES = 64 * 1024 ** 3

STAGED_COLUMNS = C.ORDER_COLUMNS + ["loaded_at"]


class BatchLedger:
    """Committed outputs of micro-batches under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/commits")
        except AnalysisException:
            return None

    def is_committed(self, batch_id: int) -> bool:
        commits = self._commits()
        return commits is not None and commits.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def last_committed(self) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        return commits.agg(F.max("batch_id")).first()[0]

    def read(self, table: str, schema: str) -> DataFrame:
        """Rows of ``table`` from committed attempts only (empty before the first commit)."""
        commits = self._commits()
        try:
            rows = self.spark.read.parquet(f"{self.root}/{table}")
        except AnalysisException:
            rows = None
        if commits is None or rows is None:
            return self.spark.createDataFrame([], schema)
        good = commits.select("batch_id", "attempt")
        return rows.join(good, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")

    def read_version(self, table: str, batch_id: int, schema: str) -> DataFrame:
        """The committed version of a per-batch table written by micro-batch ``batch_id``."""
        commits = self._commits()
        if commits is None:
            return self.spark.createDataFrame([], schema)
        row = commits.where(F.col("batch_id") == batch_id).select("attempt").first()
        if row is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.root}/{table}/batch_id={batch_id}/attempt={row[0]}")

    def write(self, table: str, batch_id: int, attempt: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(
            f"{self.root}/{table}/batch_id={batch_id}/attempt={attempt}")

    def remember(self, batch_id: int, attempt: str, lines: DataFrame) -> None:
        """Add ``row_id, content, order_month`` of new lines to the memory of the stream."""
        (lines.hint("rebalance", "order_month")
         .withColumns({"batch_id": F.lit(batch_id), "attempt": F.lit(attempt)})
         .write.mode("append").partitionBy("order_month", "batch_id", "attempt").parquet(f"{self.root}/memory"))

    def remembered(self, months: list[int]) -> DataFrame:
        """Lines of committed micro-batches ordered in one of ``months``; other partitions are not read."""
        lines = self.spark.read.schema(MEMORY_SCHEMA).parquet(f"{self.root}/memory")
        return (lines.where(F.col("order_month").isin(months))
                .join(self._commits().select("batch_id", "attempt"), ["batch_id", "attempt"], "left_semi")
                .select("row_id", "content"))

    def commit(self, batch_id: int, attempt: str) -> None:
        marker = self.spark.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string")
        marker.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")


def _schema_of(columns: list[str]) -> str:
    types = {f.name: f.dataType.simpleString() for f in C.STAGED_ORDER_LINES.fields}
    return ", ".join(f"{c} {types[c]}" for c in columns)


ACCEPTED_SCHEMA = _schema_of(STAGED_COLUMNS)
MEMORY_SCHEMA = "row_id bigint, content binary, order_month int, batch_id bigint, attempt string"


def order_month() -> Column:
    """The month of ordering as ``yyyymm``; 0 for a line without an order date."""
    return F.coalesce(F.year("order_date") * 100 + F.month("order_date"), F.lit(0)).cast("int")


@dataclass
class JudgedBatch:
    """What becomes of the new lines of a micro-batch, and what to remember of them."""

    accepted: DataFrame
    quarantine: DataFrame
    removed: DataFrame
    memory: DataFrame


def judge_order_batch(batch: DataFrame, seen: DataFrame | None = None) -> JudgedBatch:
    """Judge delivered lines, given the ``row_id`` and ``content`` of earlier ones.

    The tagged lines are written once. Replays are then found by digest among ids
    alone, so that whole lines meet only the few ids that are removed. Earlier lines that were
    not accepted have no ``content``.
    """
    tagged = ST.tag_order_rules(ST.without_copies(batch))
    if seen is not None:
        tagged = tagged.join(seen.select("row_id"), "row_id", "left_anti")
    tagged = stored(tagged, "batch")
    staged = ST.split_staging(tagged)

    lines = staged.rows.select("row_id", content_digest().alias("content"), order_month().alias("order_month"))
    judged = lines.withColumn("kept_row_id", F.min("row_id").over(Window.partitionBy("content")))
    if seen is not None:
        before = seen.where("content IS NOT NULL").groupBy("content").agg(F.min("row_id").alias("_before"))
        judged = judged.join(before, "content", "left").withColumn(
            "kept_row_id", F.coalesce("_before", "kept_row_id")).drop("_before")
    judged = stored(judged, "judged")

    is_kept = F.col("row_id") == F.col("kept_row_id")
    removed = judged.where(~is_kept).select("row_id", "kept_row_id", F.lit("replayed_line").alias("reason"))
    accepted = without_replays(staged.rows, removed).select(*STAGED_COLUMNS)
    refused = tagged.where(F.col("_rule").isNotNull()).select(
        "row_id", F.lit(None).cast("binary").alias("content"), order_month().alias("order_month"))
    memory = judged.select("row_id", F.when(is_kept, F.col("content")).alias("content"), "order_month")
    return JudgedBatch(accepted, staged.quarantine, removed, memory.unionByName(refused))


# Running totals kept per micro-batch, each a function of (previous totals, new lines).
def shipping_totals_update(previous: DataFrame, lines: DataFrame) -> DataFrame:
    add = lines.groupBy(F.col("ship_mode").alias("shipping_mode")).agg(
        exact_sum("sales", 4).alias("total_sales"), F.count("order_id").alias("total_orders"))
    return (previous.unionByName(add).groupBy("shipping_mode")
            .agg(exact_sum("total_sales", 4).alias("total_sales"),
                 F.sum("total_orders").cast("long").alias("total_orders")))


def city_totals_update(previous: DataFrame, lines: DataFrame) -> DataFrame:
    keys = ["city", "state", "country"]
    add = lines.groupBy(*keys).agg(exact_sum("profit", 16).alias("total_profit"),
                                   F.count("*").alias("lines"))
    return (previous.unionByName(add).groupBy(*keys)
            .agg(exact_sum("total_profit", 16).alias("total_profit"),
                 F.sum("lines").cast("long").alias("lines")))


RUNNING_TOTALS = {
    "shipping_totals": ("shipping_mode string, total_sales decimal(38,4), total_orders bigint",
                        shipping_totals_update),
    "city_totals": ("city string, state string, country string, total_profit decimal(38,16), "
                    "lines bigint", city_totals_update),
}


class OrderStreamIngest:
    """Micro-batch handler for delivered order lines (use with ``foreachBatch``)."""

    def __init__(self, spark: SparkSession, root: str, totals: tuple[str, ...] = ()):
        self.ledger = BatchLedger(spark, root)
        self.totals = totals

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ledger = self.ledger
        if ledger.is_committed(batch_id):
            return
        previous = ledger.last_committed()
        attempt = uuid.uuid4().hex
        checkpoint_dir(ledger.spark)
        batch = batch.persist()
        # One number per month of ordering reaches the driver.
        months = [r[0] for r in batch.select(order_month()).distinct().collect()]
        judged = judge_order_batch(batch, None if previous is None else ledger.remembered(months))
        ledger.write("accepted", batch_id, attempt, judged.accepted)
        ledger.write("quarantine", batch_id, attempt, judged.quarantine)
        ledger.write("removed", batch_id, attempt, judged.removed)
        ledger.remember(batch_id, attempt, judged.memory)
        written = ledger.spark.read.parquet(
            f"{ledger.root}/accepted/batch_id={batch_id}/attempt={attempt}")
        for name in self.totals:
            schema, update = RUNNING_TOTALS[name]
            before = (ledger.read_version(name, previous, schema) if previous is not None
                      else ledger.spark.createDataFrame([], schema))
            ledger.write(name, batch_id, attempt, update(before, written))
        ledger.commit(batch_id, attempt)
        batch.unpersist()


class CsvStreamIngest:
    """Micro-batch handler for lines of delivered CSV files (use with ``foreachBatch``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.ledger = BatchLedger(spark, root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ledger = self.ledger
        if ledger.is_committed(batch_id):
            return
        attempt = uuid.uuid4().hex
        batch = batch.persist()
        seen = ledger.read("lines", "file_name string, line_no int")
        accepted = ledger.read("accepted", _schema_of(C.ORDER_COLUMNS) + ", file_name string, line_no int")
        fresh_lines = batch.join(seen, ["file_name", "line_no"], "left_anti")
        staged = stage_feed(fresh_lines)
        again = staged.rows.join(accepted.select("row_id"), "row_id", "left_semi")
        new_rows = staged.rows.join(accepted.select("row_id"), "row_id", "left_anti")
        quarantine = staged.quarantine.unionByName(
            again.select("file_name", "line_no", F.lit("duplicate_row").alias("reason")))
        ledger.write("accepted", batch_id, attempt, new_rows)
        ledger.write("quarantine", batch_id, attempt, quarantine)
        ledger.write("lines", batch_id, attempt, fresh_lines.select("file_name", "line_no").distinct())
        ledger.commit(batch_id, attempt)
        batch.unpersist()


def run_stream(spark: SparkSession, source: str, schema, handler: Callable, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Read a Parquet table, one file or a folder of part files, as a stream and process all that are available."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    # A stream takes a single file only as the match of a pattern; this one matches no other name.
    source = source.rstrip("/")
    query = (reader.parquet(f"{source[:-1]}[{source[-1]}]").writeStream
             .foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def ingest_orders(spark: SparkSession, source: str, root: str,
                  max_files_per_trigger: int | None = None, totals: tuple[str, ...] = ()) -> DataFrame:
    """Stream delivered order lines from ``source`` into ``root``; return the accepted lines."""
    handler = OrderStreamIngest(spark, root, totals)
    run_stream(spark, source, C.DELIVERED_ORDER_LINES, handler, f"{root.rstrip('/')}/_checkpoint",
               max_files_per_trigger)
    return handler.ledger.read("accepted", ACCEPTED_SCHEMA)


def ingest_csv(spark: SparkSession, source: str, root: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream CSV lines from ``source`` into ``root``; return the accepted rows."""
    handler = CsvStreamIngest(spark, root)
    run_stream(spark, source, C.DELIVERED_CSV_LINES, handler, f"{root.rstrip('/')}/_checkpoint",
               max_files_per_trigger)
    return handler.ledger.read(
        "accepted", _schema_of(C.ORDER_COLUMNS) + ", file_name string, line_no int")


def current_totals(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The running totals after the last committed micro-batch."""
    ledger = BatchLedger(spark, root)
    schema, _ = RUNNING_TOTALS[name]
    last = ledger.last_committed()
    if last is None:
        return spark.createDataFrame([], schema)
    return ledger.read_version(name, last, schema)


def shipping_report(totals: DataFrame) -> DataFrame:
    """The shipping-mode report from running totals."""
    return (totals.select("shipping_mode", F.col("total_sales").cast(C.SALES_TOTAL_TYPE).alias("total_sales"),
                          "total_orders")
            .orderBy(F.col("total_sales").desc_nulls_first(), F.col("shipping_mode").asc()))


def top_cities_report(totals: DataFrame, k: int = 10) -> DataFrame:
    """The top ``k`` cities by mean line profit from running per-city totals."""
    keys = ["city", "state", "country"]
    ranked = totals.select(*keys, mean_half_up(F.col("total_profit"), F.col("lines")).alias("avg_profit"),
                           F.col("total_profit").cast(C.PROFIT_TOTAL_TYPE).alias("total_profit"))
    return (ranked.orderBy(F.col("avg_profit").desc_nulls_first(), *[F.col(c).asc() for c in keys])
            .limit(k))
