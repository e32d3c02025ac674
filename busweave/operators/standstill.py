"""Where buses keep standing still: clusters of standing positions seen on several bus-days."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busweave.functions.geo import EARTH_RADIUS_M, haversine_m
from busweave.functions.times import epoch_seconds

PLACE = ["city", "latitude", "longitude"]
BUS_DAY = ["service_date", "bus_code"]


def standing_pings(pings: DataFrame, within_m: float = 20, after_s: tuple[int, int] = (30, 120)) -> DataFrame:
    """The pings whose bus is still within ``within_m`` metres at some ping ``after_s`` seconds later."""
    later = Window.partitionBy("city", *BUS_DAY).orderBy(epoch_seconds("timestamp")).rangeBetween(*after_s)
    still = F.exists("later", lambda p: haversine_m("latitude", "longitude", p["latitude"], p["longitude"]) <= within_m)
    return pings.withColumn("later", F.collect_list(F.struct("latitude", "longitude")).over(later)).where(still).drop("later")


def _cube(reach_m: float) -> Column:
    """The cube around the globe that holds a position; two positions in one cube are within ``reach_m`` metres."""
    lat, lon, edge = F.radians("latitude"), F.radians("longitude"), 0.56 * reach_m / EARTH_RADIUS_M
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct("city", *(F.floor(place / edge).alias(axis) for axis, place in axes.items()))


def _neighbours(cubes: DataFrame) -> DataFrame:
    """Pairs ``cube``, ``near`` of filled cubes at most two apart on each axis, each cube with itself as well."""
    around = F.expr("""explode(transform(sequence(0, 124), i -> struct(cube.city AS city,
                     cube.x + i % 5 - 2 AS x, cube.y + i div 5 % 5 - 2 AS y, cube.z + i div 25 - 2 AS z)))""")
    return cubes.select("cube", around.alias("near")).join(cubes.select(F.col("cube").alias("near")), "near")


def _metres(a: str, b: str) -> Column:
    return haversine_m(f"{a}.latitude", f"{a}.longitude", f"{b}.latitude", f"{b}.longitude")


def core_places(standing: DataFrame, cut: Callable[[DataFrame], DataFrame], reach_m: float = 50,
                bus_days: int = 3) -> DataFrame:
    """``PLACE`` and ``cube`` of the positions with standing pings of enough bus-days within reach.

    In a cube with enough bus-days of its own every position qualifies.  Only positions in
    the other cubes, which few buses visit, are compared with those around them.
    """
    visits = cut(standing.select(*PLACE, *BUS_DAY).distinct().withColumn("cube", _cube(reach_m)))
    counts = cut(visits.groupBy("cube").agg(F.count_distinct(F.struct(*BUS_DAY)).alias("n")))
    places = visits.select(*PLACE, "cube").distinct().join(counts, "cube")
    around = visits.select(F.col("cube").alias("near"), F.struct("latitude", "longitude").alias("other"),
                           F.struct(*BUS_DAY).alias("bus_day"))
    compared = (places.where(F.col("n") < bus_days).withColumn("here", F.struct("latitude", "longitude"))
                .join(_neighbours(counts), "cube").join(around, "near").where(_metres("here", "other") <= reach_m)
                .groupBy(*PLACE, "cube").agg(F.count_distinct("bus_day").alias("n")))
    return places.where(F.col("n") >= bus_days).unionByName(compared.where(F.col("n") >= bus_days)).select(*PLACE, "cube")


def linked_groups(nodes: DataFrame, links: DataFrame, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``group``, the smallest node that a chain of links (``a``, ``b``) leads to.

    Each round takes the smallest group among the neighbours and then that group's own group,
    so long chains need few rounds.
    """
    links = cut(links.select("a", "b").union(links.select("b", "a")).distinct())
    groups = cut(nodes.select("node", F.col("node").alias("group")))
    while True:
        lowest = links.join(groups.select(F.col("node").alias("b"), "group"), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("group").alias("low"))
        via = groups.join(lowest, "node", "left").select(
            "node", F.col("group").alias("old"), F.least("group", "low").alias("via"))
        found = cut(via.join(groups.select(F.col("node").alias("via"), "group"), "via").select("node", "old", "group"))
        if found.where("old != group").isEmpty():
            return groups
        groups = found.select("node", "group")


def group_places(core: DataFrame, cut: Callable[[DataFrame], DataFrame], reach_m: float = 50) -> DataFrame:
    """``PLACE`` and ``group``: positions that a chain of steps of at most ``reach_m`` metres connects.

    Positions of one cube belong together, so only cubes have to be linked.  Two cubes are first judged by
    the position of each that is nearest to the other's middle.  Where these are too far apart and no other
    chain connects the cubes, all positions that could be near enough are compared.
    """
    core = cut(core.withColumn("here", F.struct("latitude", "longitude")))
    middle = F.struct(*(F.avg(c).alias(c) for c in ("latitude", "longitude")))
    middles = core.groupBy("cube").agg(middle.alias("middle"))
    sizes = cut(core.join(middles, "cube").groupBy("cube", "middle").agg(F.max(_metres("here", "middle")).alias("radius")))
    other = sizes.select(F.col("cube").alias("near"), "middle", "radius")
    facing = (core.join(_neighbours(sizes).where("cube != near"), "cube").join(other, "near")
              .withColumn("m", _metres("here", "middle")).where(F.col("m") <= F.col("radius") + reach_m + 0.001)
              .select("cube", "near", "here", "m"))
    facing = cut(facing)

    def across(sides: DataFrame) -> DataFrame:
        """Positions ``p`` and ``q`` on both sides of each pair of cubes ``a`` < ``b``."""
        low = sides.where("cube < near").select(F.col("cube").alias("a"), F.col("near").alias("b"), F.col("here").alias("p"))
        high = sides.where("cube > near").select(F.col("near").alias("a"), F.col("cube").alias("b"), F.col("here").alias("q"))
        return low.join(high, ["a", "b"])

    nearest = facing.groupBy("cube", "near").agg(F.min_by("here", F.struct("m", "here")).alias("here"))
    judged = cut(across(nearest).select("a", "b", (_metres("p", "q") <= reach_m).alias("linked")))
    nodes = sizes.select(F.col("cube").alias("node"))
    groups = linked_groups(nodes, judged.where("linked"), cut)
    apart = (judged.where("NOT linked").join(groups.select(F.col("node").alias("a"), F.col("group").alias("of_a")), "a")
             .join(groups.select(F.col("node").alias("b"), F.col("group").alias("of_b")), "b").where("of_a != of_b"))
    unsure = apart.select(F.col("a").alias("cube"), F.col("b").alias("near")).union(apart.select("b", "a"))
    more = across(facing.join(unsure, ["cube", "near"])).where(_metres("p", "q") <= reach_m).select("a", "b").distinct()
    groups = linked_groups(nodes, judged.where("linked").select("a", "b").union(more), cut)
    return core.join(groups.withColumnRenamed("node", "cube"), "cube").select(*PLACE, "group")


def standstill_hotspots(pings: DataFrame, stops: DataFrame, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per place where buses of several days stood: its pings, bus-days, middle and nearest stop.

    Hotspots are numbered within their city, those with most pings first.  ``cut`` ends a table's lineage.
    """
    standing = cut(standing_pings(pings))
    grouped = standing.join(group_places(core_places(standing, cut), cut), PLACE)
    spots = cut(grouped.groupBy("city", "group").agg(
        F.count("*").alias("n_pings"), F.count_distinct(F.struct(*BUS_DAY)).alias("n_bus_days"),
        F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon")))
    known = stops.select("city", "stop_lat", "stop_lon").dropna().distinct()
    nearest = spots.join(known, "city").groupBy("city", "group").agg(
        F.min(haversine_m("lat", "lon", "stop_lat", "stop_lon")).alias("stop_m"))
    rank = F.row_number().over(Window.partitionBy("city").orderBy(F.desc("n_pings"), F.desc("n_bus_days"), "lat"))
    return spots.join(nearest, ["city", "group"], "left").select(
        "city", rank.alias("hotspot"), "n_pings", "n_bus_days", "lat", "lon", "stop_m")
