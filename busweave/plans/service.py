"""How the service ran: time spent at stops, speeds between them, and delays against the timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busweave.functions.times import add_seconds
from busweave.operators import matching as mt
from busweave.operators import standstill
from busweave.plans.context import TransitData
from busweave.plans.feeds import normalize_gps_feeds
from busweave.plans.matching import MatchingRun
from busweave.sources import passages
from busweave.sources.tables import read_table


def dwell_times(classified: DataFrame, stop_map: DataFrame) -> DataFrame:
    """First and last good ping of a bus at each stop of a trip, and the seconds between them."""
    stops = stop_map.withColumnRenamed("shape_pt_sequence", "seq")
    at_stop = classified.filter("problem = 'NO_PROBLEM'").join(stops, ["city", "shape_id", "seq"])
    stays = at_stop.groupBy("city", "service_date", "bus_code", "trip_num", "shape_id", "seq", "stop_id").agg(
        F.min("timestamp").alias("first_ping"), F.max("timestamp").alias("last_ping"), F.count("*").alias("n_pings"))
    return stays.withColumn("dwell_seconds", F.timestamp_diff("SECOND", F.col("first_ping"), F.col("last_ping"))).select(
        *stays.columns[:-1], "dwell_seconds", "n_pings")


def segment_speeds(timed: DataFrame, shape_points: DataFrame) -> DataFrame:
    """Median speed between neighbouring observed stops of a shape, by hour of departure.

    Runs of unknown length, or without time or distance, say nothing about speed and are left out.
    """
    trip = ["service_date", "busCode", "tripNum", "shapeId"]
    known = timed.filter(" AND ".join(f"{c} IS NOT NULL" for c in [*trip[1:], "shapeSequence"]))
    calls = known.groupBy(*trip, "shapeSequence").agg(F.min("gps_datetime").alias("time"))
    vertices = shape_points.select(F.col("shape_id").alias("shapeId"), F.col("seq").alias("shapeSequence"), "dist_traveled")
    here = F.struct("shapeSequence", "time", "dist_traveled")
    runs = calls.join(vertices, ["shapeId", "shapeSequence"], "left").withColumn(
        "next", F.lead(here).over(Window.partitionBy(*trip).orderBy("shapeSequence")))
    runs = runs.withColumns({"metres": F.col("next.dist_traveled") - F.col("dist_traveled"),
                             "seconds": F.timestamp_diff("SECOND", F.col("time"), F.col("next.time"))})
    speeds = runs.filter("metres > 0 AND seconds > 0").groupBy(
        F.col("shapeId").alias("shape_id"), F.col("shapeSequence").alias("from_seq"),
        F.col("next.shapeSequence").alias("to_seq"), F.hour("time").alias("hour"),
    ).agg(F.count("*").alias("n_runs"), F.median(F.col("metres") / F.col("seconds") * 3.6).alias("median_kmh"))
    routes = mt.profile_shapes(shape_points).select("shape_id", "route")
    return speeds.join(routes, "shape_id").select("route", *speeds.columns)


def delays(timed: DataFrame, shape_stops: DataFrame, within_minutes: int = 90) -> DataFrame:
    """The passage nearest to each timetabled call, on every day on which the call's shape was served.

    Calls and passages of one stop, shape and day are put in time order together, so
    each call finds the passage before and after it without being paired with all.
    """
    parts = [F.regexp_extract("arrival_time", r"^(\d{1,3}):([0-5]\d):([0-5]\d)$", i).try_cast("long") for i in (1, 2, 3)]
    calls = shape_stops.select("shape_id", "stop_id", F.col("route_id").alias("route"), "trip_id", "stop_sequence",
                               (parts[0] * 3600 + parts[1] * 60 + parts[2]).alias("second")).filter("second IS NOT NULL")
    seen = timed.filter("service_date IS NOT NULL AND shapeId IS NOT NULL").select(
        "service_date", F.col("shapeId").alias("shape_id"), F.col("stopPointId").alias("stop_id"),
        F.col("gps_datetime").alias("time"), F.col("gps_datetime").alias("passage"))
    due = calls.join(seen.select("service_date", "shape_id").distinct(), "shape_id").withColumn(
        "time", add_seconds(F.col("service_date").cast("timestamp_ntz"), F.col("second"))).drop("second")
    both = due.unionByName(seen.distinct(), allowMissingColumns=True)
    place = Window.partitionBy("service_date", "shape_id", "stop_id")
    nearest = F.last("passage", ignorenulls=True)
    before = nearest.over(place.orderBy("time", F.col("passage").isNull()).rowsBetween(Window.unboundedPreceding, 0))
    after = nearest.over(place.orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumns({"before": before, "after": after}).filter("trip_id IS NOT NULL")
    early = F.timestamp_diff("MICROSECOND", F.col("before"), F.col("time"))
    late = F.timestamp_diff("MICROSECOND", F.col("time"), F.col("after"))
    closest = F.when(F.col("after").isNull() | (early <= late), F.col("before")).otherwise(F.col("after"))
    near = F.least(early, late) < within_minutes * 60_000_000
    observed = found.withColumn("observed_time", F.when(near, closest))
    return observed.select(
        "service_date", "route", "trip_id", "stop_sequence", "stop_id", F.col("time").alias("scheduled_time"),
        "observed_time", F.timestamp_diff("SECOND", F.col("time"), F.col("observed_time")).alias("delay_seconds"))


def stop_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each bus stayed at each stop of its trips."""
    run = MatchingRun(spark, tables_dir)
    return dwell_times(run.classified, run.stop_map)


def segment_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical speed on each stretch between stops by hour of day."""
    timed = passages.clean_passages(read_table(spark, tables_dir, "passages"))
    return segment_speeds(timed, read_table(spark, tables_dir, "shape_points"))


def timetable_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late or early each timetabled stop call was served, and which calls no bus served."""
    timed = passages.clean_passages(read_table(spark, tables_dir, "busy_passages"))
    return delays(timed, read_table(spark, tables_dir, "shape_stops"))


def standstill_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places where buses of several days stood still, and how far each is from the nearest stop."""
    pings = normalize_gps_feeds(spark, tables_dir).drop("gps_id").distinct()
    d = TransitData(spark, tables_dir)
    return standstill.standstill_hotspots(pings, d.stops, d.cut)
