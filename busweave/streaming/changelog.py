"""Exactly-once result tables for streaming aggregations.

Spark's file sink only appends, so each micro-batch's rows are written with
``foreachBatch`` into a folder named after the batch id.  A replayed batch
(after a restart from the checkpoint) overwrites its own folder, so no row
is written twice.  Where later rows replace earlier ones, the current table
is the row of the latest batch per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_changelog(updates: DataFrame, path: str, checkpoint: str,
                    transform=None) -> StreamingQuery:
    """Start an update-mode query that appends each batch's changes under ``path``.

    ``transform`` may reshape a batch (a plain DataFrame) before it is written.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return (updates.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest batch's row for every key of a changelog folder."""
    log = spark.read.parquet(path)
    w = Window.partitionBy(*keys)
    latest = log.withColumn("__last", F.max("batch_id").over(w))
    return latest.filter(F.col("batch_id") == F.col("__last")).drop("__last", "batch_id")
