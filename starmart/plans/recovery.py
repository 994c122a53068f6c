"""Repair of quarantined CSV lines, each loaded once.

Every repair writes a new version of the quarantine and the lines it recovered, then one row that
makes the version count. Readers use the latest version, so a line is either in the
quarantine or among the loaded ones, and a run stopped part-way leaves the version before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.plans.warehouse import new_build_id
from starmart.sources.csv_feed import recover_day_first, stage_feed
from starmart.sources.storage import write_new, written


class CsvQuarantine:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[str]:
        """Versions that count, oldest first (one small row each)."""
        try:
            marks = self.spark.read.schema("version string, number long").parquet(f"{self.root}/versions/*")
        except AnalysisException:
            return []
        return [r["version"] for r in marks.orderBy("number").collect()]

    def lines(self) -> DataFrame:
        """``file_name, line_no, reason`` of the lines that are still quarantined."""
        return self.spark.read.parquet(f"{self.root}/quarantine/{self.versions()[-1]}")

    def loaded(self) -> DataFrame:
        """Rows accepted at first and rows recovered since, each with the ``version`` that loaded it."""
        paths = [f"{self.root}/orders/version={v}" for v in self.versions()]
        return self.spark.read.option("basePath", f"{self.root}/orders").parquet(*paths)

    def recovered(self) -> DataFrame:
        """Rows that a repair has loaded."""
        return self.loaded().where(F.col("version") != self.versions()[0]).drop("version")

    def _commit(self, orders: DataFrame, quarantine: DataFrame) -> None:
        number, version = len(self.versions()), new_build_id()
        write_new(orders, f"{self.root}/orders/version={version}")
        written(quarantine, f"{self.root}/quarantine/{version}")
        mark = self.spark.createDataFrame([(version, number)], "version string, number long")
        # A number can be taken once, so of two repairs at work together one fails.
        write_new(mark.coalesce(1), f"{self.root}/versions/{number}")

    def repair(self, feed: DataFrame) -> None:
        """Stage ``feed`` if nothing is staged yet, then load lines whose dates are written day first."""
        if not self.versions():
            staged = stage_feed(feed)
            self._commit(staged.rows, staged.quarantine)
        found = recover_day_first(feed, self.lines(), self.loaded())
        if len(self.versions()) == 1 or not found.rows.isEmpty():
            self._commit(found.rows, found.quarantine)
