"""Tables written day by day, so that a stopped run goes on where it left off.

Every day is written to new files of its own.  Only then is it entered in a log of finished
days, one small row that names these files.  Readers follow the log's latest entry of each day, so a
half-written day is never seen, a day written anew replaces its old rows at once, even if it has
none any more, and nothing ever has to be deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "day date, run string, entered long"


class DayStore:
    """Named tables under one folder, with all tables of a day finished together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _log(self) -> DataFrame:
        # Appending nothing makes sure that the log exists.
        self.spark.createDataFrame([], _LOG).write.mode("append").parquet(f"{self.folder}/finished_days")
        return self.spark.read.schema(_LOG).parquet(f"{self.folder}/finished_days")

    def finished(self) -> dict[date | None, str]:
        """The run that holds each finished day."""
        latest = self._log().groupBy("day").agg(F.max_by("run", "entered").alias("run"))
        return {r["day"]: r["run"] for r in latest.collect()}

    def write_day(self, day: date | None, tables: dict[str, DataFrame]) -> None:
        """Write the rows of one day and enter the day as finished."""
        run = uuid.uuid4().hex
        for name, rows in tables.items():
            rows.write.parquet(f"{self.folder}/{name}/run={run}")
        entry = self.spark.createDataFrame([(day, run, time.time_ns())], _LOG)
        entry.coalesce(1).write.mode("append").parquet(f"{self.folder}/finished_days")

    def read(self, name: str, days: Iterable[date | None] | None = None) -> DataFrame:
        """The rows of all finished days, or of some, of which at least one must be finished; only their files are read."""
        finished = self.finished()
        runs = [run for day, run in finished.items() if days is None or day in set(days)]
        return self.spark.read.option("basePath", f"{self.folder}/{name}").parquet(
            *[f"{self.folder}/{name}/run={run}" for run in runs]).drop("run")
