"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from busweave.session import run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared run folder and return the table read back.

    A written table is computed once, ends the lineage, and survives the loss of
    any executor.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, 'corpus')}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
