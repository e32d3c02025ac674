"""Earliest arrivals by bus and on foot over one day's observed passages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busweave.functions.geo import EARTH_RADIUS_M, haversine_m

STOP = ["service_date", "stop_id"]
BUS_RUN = ["service_date", "route", "bus_code", "trip_num", "shape_id"]


def footpaths(stops: DataFrame, max_walk_m: float, walk_mps: float) -> DataFrame:
    """Stop pairs of a feed within walking distance: ``feed_id``, ``from_stop``, ``to_stop``, ``walk_s``.

    Stops are dealt to cubes around the globe with edges as long as the walking distance.  Each stop
    meets only those of its own cube and the cubes that touch it.
    """
    edge = max_walk_m / EARTH_RADIUS_M
    s = stops.select("feed_id", "stop_id", F.col("stop_lat").alias("lat"), F.col("stop_lon").alias("lon")).dropna()
    lat, lon = F.radians("lat"), F.radians("lon")
    for axis, place in {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}.items():
        s = s.withColumn(axis, F.floor(place / edge))
    near = F.expr("""explode(transform(sequence(0, 26), i ->
                  struct(x + i % 3 - 1 AS x, y + i div 3 % 3 - 1 AS y, z + i div 9 - 1 AS z)))""")
    a = s.select("feed_id", F.col("stop_id").alias("from_stop"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"),
                 near.alias("cube"))
    b = s.select("feed_id", F.col("stop_id").alias("to_stop"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"),
                 F.struct("x", "y", "z").alias("cube"))
    metres = haversine_m("lat_a", "lon_a", "lat_b", "lon_b")
    return (a.join(b, ["feed_id", "cube"]).where("from_stop != to_stop").withColumn("m", metres)
            .where(F.col("m") <= max_walk_m)
            .select("feed_id", "from_stop", "to_stop", (F.col("m") / walk_mps).alias("walk_s")))


def earliest_arrivals(days: DataFrame, passages: DataFrame, stops: DataFrame, origin: tuple[float, float],
                      cut: Callable[[DataFrame], DataFrame], limit_s: float = 4_200, max_walk_m: float = 1_600,
                      walk_mps: float = 1.33, board_s: float = 60) -> DataFrame:
    """Seconds from the start until each stop can be reached, per day: ``service_date``, ``stop_id``, ``arrival_s``.

    ``days`` holds every ``service_date`` with its ``feed_id``; ``passages`` the columns of ``BUS_RUN``,
    ``stop_id`` and ``at_s``, seconds after the start of the journey; ``stops`` the positions by feed.

    A journey consists of walks and rides, never two walks in a row.  The search works in rounds of one
    ride and the walk after it.  A round boards only at stops whose arrival has improved in the round before
    and walks on only from stops that a bus has reached sooner, so it touches less and less.  ``cut`` ends
    a round's lineage.
    """
    passages = cut(passages.where((F.col("at_s") >= board_s) & (F.col("at_s") <= limit_s)).dropna())
    paths = cut(days.join(footpaths(stops, max_walk_m, walk_mps), "feed_id").drop("feed_id"))
    to_stop = haversine_m(F.lit(origin[0]), F.lit(origin[1]), "stop_lat", "stop_lon")
    on_foot = days.join(stops, "feed_id").withColumn("m", to_stop).where(F.col("m") <= max_walk_m)
    # by_bus_s is the earliest arrival by bus, from which walking on is allowed.
    reached = on_foot.groupBy(*STOP).agg(F.min(F.col("m") / walk_mps).alias("arrival_s")).where(F.col("arrival_s") <= limit_s)
    reached = cut(reached.withColumn("by_bus_s", F.lit(None).cast("double")).withColumn("improved", F.lit(True)))
    while not (waiting := reached.where("improved")).isEmpty():
        boarded = (waiting.join(passages, STOP).where(F.col("at_s") >= F.col("arrival_s") + board_s)
                   .groupBy(*BUS_RUN).agg(F.min("at_s").alias("boarded_s")))
        ridden = (passages.join(boarded, BUS_RUN).where("at_s > boarded_s")
                  .groupBy(*STOP).agg(F.min("at_s").cast("double").alias("ride_s")))
        known = reached.select(*STOP, "arrival_s", "by_bus_s")
        sooner = cut(ridden.join(known, STOP, "left").where("by_bus_s IS NULL OR ride_s < by_bus_s").select(*STOP, "ride_s"))
        walked = (sooner.join(paths.withColumnRenamed("from_stop", "stop_id"), STOP)
                  .select("service_date", F.col("to_stop").alias("stop_id"), (F.col("ride_s") + F.col("walk_s")).alias("new_s"),
                          F.lit(None).cast("double").alias("new_bus_s")).where(F.col("new_s") <= limit_s))
        found = sooner.select(*STOP, F.col("ride_s").alias("new_s"), F.col("ride_s").alias("new_bus_s")).union(walked)
        found = found.groupBy(*STOP).agg(F.min("new_s").alias("new_s"), F.min("new_bus_s").alias("new_bus_s"))
        reached = cut(known.join(found, STOP, "full").select(
            *STOP, F.least("arrival_s", "new_s").alias("arrival_s"), F.least("by_bus_s", "new_bus_s").alias("by_bus_s"),
            F.coalesce(F.col("new_s") < F.col("arrival_s"), F.col("new_s").isNotNull() & F.col("arrival_s").isNull())
            .alias("improved")))
    return reached.select(*STOP, "arrival_s")
