"""Time between buses at each stop: how well routes keep their planned headway, and where buses bunch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busweave.sources import passages
from busweave.sources.tables import read_table

_STOP_DAY = ["service_date", "route", "stopPointId"]


def stop_passages(raw: DataFrame) -> DataFrame:
    """One row per bus, stop and time, with the route's planned headway in minutes (null if none is stated)."""
    minutes = F.col("routeFrequency").try_cast("double")
    planned = F.when((minutes > 0) & (minutes < float("inf")), minutes)
    typed = passages.typed_passages(raw, {"planned_mins": planned})
    keys = [*_STOP_DAY, "busCode"]
    known = typed.filter(" AND ".join(f"{c} IS NOT NULL" for c in ["gps_datetime", "route", "stopPointId", "busCode"]))
    return known.groupBy(*keys, "gps_datetime").agg(F.min("planned_mins").alias("planned_mins"))


def with_previous(timed: DataFrame) -> DataFrame:
    """Each passage with the one before it at the same stop of the same route and day.

    A window holds one stop's passages of one route and day, which the road bounds.
    """
    order = Window.partitionBy(*_STOP_DAY).orderBy("gps_datetime", "busCode")
    before = F.lag(F.struct("gps_datetime", "busCode")).over(order)
    gap = F.timestamp_diff("SECOND", F.col("before.gps_datetime"), F.col("gps_datetime"))
    return timed.withColumn("before", before).filter("before IS NOT NULL").withColumn("gap_s", gap)


def route_headway_adherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed and planned minutes between buses for every stop, route and service day."""
    gaps = with_previous(stop_passages(read_table(spark, tables_dir, "busy_passages")))
    mins = F.col("gap_s") / 60
    return gaps.groupBy(*_STOP_DAY).agg(
        F.count("*").alias("n_headways"), F.avg(mins).alias("mean_headway_mins"),
        F.avg("planned_mins").alias("planned_headway_mins"),
        F.avg(F.abs(mins - F.col("planned_mins"))).alias("mean_deviation_mins"),
    ).withColumnRenamed("stopPointId", "stop_id")


def bus_bunching_events(spark: SparkSession, tables_dir: str, fraction: float = 0.25) -> DataFrame:
    """Neighbouring buses that pass a stop within ``fraction`` of the planned headway."""
    gaps = with_previous(stop_passages(read_table(spark, tables_dir, "busy_passages")))
    close = (F.col("before.busCode") != F.col("busCode")) & (F.col("gap_s") < fraction * 60 * F.col("planned_mins"))
    return gaps.filter(close).select(
        "service_date", "route", F.col("stopPointId").alias("stop_id"), F.col("before.busCode").alias("bus_code"),
        F.col("before.gps_datetime").alias("passage_time"), F.col("busCode").alias("next_bus_code"),
        F.col("gps_datetime").alias("next_passage_time"), F.col("gap_s").alias("headway_seconds"),
        F.col("planned_mins").alias("planned_headway_mins"))
