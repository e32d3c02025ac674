"""How far riders get within a time limit, by the buses that really ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busweave.functions.times import seconds_between
from busweave.operators import reach
from busweave.plans.context import PLANNER_CITY, TransitData
from busweave.sources import network

CITY_CENTRE = (-7.220618, -35.889375)


def observed_isochrones(spark: SparkSession, tables_dir: str, origin: tuple[float, float] = CITY_CENTRE,
                        start: str = "12:00:00") -> DataFrame:
    """Every stop within 70 minutes of ``origin`` on each day, leaving at ``start``, banded at 30, 60 and 70 minutes."""
    d = TransitData(spark, tables_dir)
    days = network.with_feed(d.passages.select("service_date").distinct(), d.feeds, PLANNER_CITY, "service_date")
    leaves = F.to_timestamp_ntz(F.concat(F.col("service_date").cast("string"), F.lit(f" {start}")))
    passages = d.passages.select(
        "service_date", "route", F.col("busCode").alias("bus_code"), F.col("tripNum").alias("trip_num"),
        F.col("shapeId").alias("shape_id"), F.col("stopPointId").alias("stop_id"),
        seconds_between(leaves, "gps_datetime").alias("at_s"))
    stops = d.stops.where(F.col("city") == PLANNER_CITY)
    found = reach.earliest_arrivals(days, passages, stops, origin, d.cut)
    minutes = F.col("arrival_s") / 60
    band = F.when(minutes <= 30, "0-30").when(minutes <= 60, "30-60").otherwise("60-70")
    return found.select("service_date", "stop_id", minutes.alias("travel_mins"), band.alias("band"))
