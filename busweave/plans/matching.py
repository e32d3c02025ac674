"""The map-matching job and its stages over a data folder (GPS feeds, shapes, stop map)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busweave.operators import matching as mt
from busweave.plans.feeds import HAVERSINE_SQL as _HAVERSINE_SQL
from busweave.plans.feeds import NORMALIZE_GPS_FEEDS_SQL, normalize_gps_feeds
from busweave.sources import network
from busweave.sources.tables import read_table


class MatchingRun:
    """Lazily built stages of one matching run over a data folder.

    ``cut_lineage`` (the default) checkpoints the trajectories, the trips,
    the numbered segments and the classified pings to the session's
    checkpoint folder.  Later stages then start from those files: a lost
    executor recomputes from the last checkpoint rather than from the raw
    feeds, and each stage's query plan stays small instead of repeating
    every upstream stage it reuses.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, cut_lineage: bool = True,
                 cities: list[str] | None = None):
        """``cities`` restricts the run to these cities' feeds."""
        self.spark = spark
        self.tables_dir = tables_dir
        self.cut_lineage = cut_lineage
        self.cities = cities

    def _cut(self, df: DataFrame) -> DataFrame:
        if not self.cut_lineage:
            return df
        from busweave.session import checkpoint_root
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    @cached_property
    def pings(self) -> DataFrame:
        pings = normalize_gps_feeds(self.spark, self.tables_dir)
        return pings if self.cities is None else pings.filter(F.col("city").isin(self.cities))

    @cached_property
    def shape_points(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "shape_points")

    @cached_property
    def trajectories(self) -> DataFrame:
        return self._cut(mt.build_trajectories(self.pings))

    @cached_property
    def profiles(self) -> DataFrame:
        return mt.profile_shapes(self.shape_points)

    @cached_property
    def candidates(self) -> DataFrame:
        return mt.candidate_shapes(self.trajectories, self.profiles)

    @cached_property
    def visits(self) -> DataFrame:
        return mt.terminal_visits(self.trajectories, self.profiles)

    @cached_property
    def anchors(self) -> DataFrame:
        return mt.visit_anchors(self.visits)

    @cached_property
    def trips(self) -> DataFrame:
        return self._cut(mt.shape_trips(self.anchors))

    @cached_property
    def kept(self) -> DataFrame:
        return mt.kept_shapes(self.candidates, self.trips, self.profiles)

    @cached_property
    def segments(self) -> DataFrame:
        return self._cut(mt.number_trips(self.trips, self.kept))

    @cached_property
    def assigned(self) -> DataFrame:
        return mt.assign_pings_to_trips(self.trajectories, self.segments)

    @cached_property
    def vertex_arrays(self) -> DataFrame:
        return mt.shape_vertex_arrays(self.shape_points)

    @cached_property
    def snapped(self) -> DataFrame:
        return mt.snap_to_shape(self.assigned, self.vertex_arrays)

    @cached_property
    def classified(self) -> DataFrame:
        return self._cut(mt.classify_pings(self.assigned, self.vertex_arrays, self.profiles))

    @cached_property
    def latest(self) -> DataFrame:
        return mt.latest_ping_per_vertex(self.classified)

    @cached_property
    def passages(self) -> DataFrame:
        return mt.interpolate_passages(self.latest, self.shape_points)

    @cached_property
    def stop_map(self) -> DataFrame:
        return network.shape_stop_map(read_table(self.spark, self.tables_dir, "shape_stops"))

    @cached_property
    def stop_events(self) -> DataFrame:
        # Only stop vertices (plus the observed anchors) need a passage time.
        wanted = self.stop_map.select("city", "shape_id", F.col("shape_pt_sequence").alias("seq"))
        timed = mt.interpolate_passages(self.latest, self.shape_points, wanted)
        return mt.stop_events(timed, self.stop_map, self.shape_points, self.profiles)


def build_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bus-day's pings in time order with index, route and ping count."""
    return MatchingRun(spark, tables_dir).trajectories.select(
        "city", "service_date", "bus_code", "gps_id", "idx", "bus_route", "n_pings", "has_shape")


def profile_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoints, length, largest hop, loop flag and tolerance of every shape."""
    return MatchingRun(spark, tables_dir).profiles.select(
        "city", "shape_id", "route", "route_frequency", "n_vertices", "start_lat", "start_lon",
        "end_lat", "end_lon", "length_m", "max_hop_m", "is_round", "tolerance_m")


def candidate_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus-days paired with every shape of their route."""
    return MatchingRun(spark, tables_dir).candidates


def terminal_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings near a candidate shape's terminals, grouped into visits."""
    return MatchingRun(spark, tables_dir).visits


def visit_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ping closest to the terminal per visit and side."""
    return MatchingRun(spark, tables_dir).anchors


def loop_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between successive start anchors on loop-like candidates."""
    return mt.loop_trips(MatchingRun(spark, tables_dir).anchors)


def directional_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end anchors paired into trips, broken trips flagged."""
    return mt.directional_trips(MatchingRun(spark, tables_dir).anchors)


def choose_round_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single best shape of bus-days whose candidates include a loop."""
    r = MatchingRun(spark, tables_dir)
    return mt.choose_round_shape(r.candidates, r.trips)


def choose_directional_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A main shape and its return shape for bus-days with many one-way shapes."""
    r = MatchingRun(spark, tables_dir)
    return mt.choose_directional_shapes(r.candidates, mt.directional_trips(r.anchors), r.profiles)


def number_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered, clipped trip segments of each bus-day across its kept shapes."""
    return MatchingRun(spark, tables_dir).segments


def assign_pings_to_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ping with its covering trip segment, or marked shapeless."""
    return MatchingRun(spark, tables_dir).assigned.select(
        "city", "service_date", "bus_code", "gps_id", "idx", "trip_num", "shape_id",
        "segment_status")


def snap_to_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest vertex of the trip shape for every ping that has one."""
    return MatchingRun(spark, tables_dir).snapped


def classify_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching status of every ping."""
    return MatchingRun(spark, tables_dir).classified.select(
        "city", "service_date", "gps_id", "trip_num", "shape_id", "seq", "distance_m", "problem")


def latest_ping_per_vertex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last ping per bus trip and shape vertex."""
    return MatchingRun(spark, tables_dir).latest.drop(*mt.PING_COLUMNS)


def interpolate_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated passage time of every vertex of each bus trip's shape."""
    return MatchingRun(spark, tables_dir).passages.drop("problem", *mt.PING_COLUMNS)


def stop_events_from_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolated vertices that serve a stop, as stop events."""
    return MatchingRun(spark, tables_dir).stop_events


def match_gps_to_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole matching job: when each bus passed each stop of each trip, per day."""
    return MatchingRun(spark, tables_dir, cut_lineage=True).stop_events


def write_stop_events(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Run the matching job and write stop events partitioned by city and service day."""
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    ev = match_gps_to_stops(spark, tables_dir)
    (ev.repartition("city", "service_date", "busCode")
     .sortWithinPartitions("city", "service_date", "busCode",
                           F.col("gps_datetime").asc_nulls_first())
     .write.mode("overwrite").partitionBy("city", "service_date").parquet(out_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements stating what the jobs above return (input tables are views).

PROFILE_SHAPES_SQL = f"""
WITH h AS (
  SELECT *, {_HAVERSINE_SQL.format(a1="lat", a2="lon", b1="nlat", b2="nlon")} AS hop
  FROM (SELECT *, lead(lat) OVER w AS nlat, lead(lon) OVER w AS nlon FROM shape_points
        WINDOW w AS (PARTITION BY city, shape_id ORDER BY seq))
), a AS (
  SELECT city, shape_id, first(route ORDER BY seq) AS route,
         first(route_frequency ORDER BY seq) AS route_frequency, count(*) AS n_vertices,
         first(lat ORDER BY seq) AS start_lat, first(lon ORDER BY seq) AS start_lon,
         first(lat ORDER BY seq DESC) AS end_lat, first(lon ORDER BY seq DESC) AS end_lon,
         first(dist_traveled ORDER BY seq DESC) AS length_m, max(hop) AS max_hop_m
  FROM h GROUP BY city, shape_id
)
SELECT *,
       coalesce({_HAVERSINE_SQL.format(a1="start_lat", a2="start_lon", b1="end_lat", b2="end_lon")}
                <= max_hop_m, false) AS is_round,
       CAST(floor(length_m / (n_vertices * 0.09)) AS BIGINT) AS tolerance_m
FROM a
"""

_TRAJECTORY_ROWS_SQL = f"""
WITH p AS ({NORMALIZE_GPS_FEEDS_SQL}),
r AS (
  SELECT city, service_date, bus_code,
         first(line_code ORDER BY "timestamp", gps_id)
           FILTER (WHERE line_code IS NOT NULL AND line_code <> 'REC') AS bus_route,
         count(*) AS n_pings
  FROM p GROUP BY city, service_date, bus_code
)
SELECT p.*,
       CAST(row_number() OVER (PARTITION BY p.city, p.service_date, p.bus_code
                               ORDER BY p."timestamp", p.gps_id) - 1 AS INTEGER) AS idx,
       r.bus_route, r.n_pings, (r.n_pings > 1 AND r.bus_route IS NOT NULL) AS has_shape
FROM p JOIN r USING (city, service_date, bus_code)
"""

BUILD_TRAJECTORIES_SQL = f"""
SELECT city, service_date, bus_code, gps_id, idx, bus_route, n_pings, has_shape
FROM ({_TRAJECTORY_ROWS_SQL})
"""

CANDIDATE_SHAPES_SQL = f"""
WITH t AS ({BUILD_TRAJECTORIES_SQL}),
prof AS ({PROFILE_SHAPES_SQL}),
n AS (SELECT city, route, count(*) AS n_shapes FROM prof GROUP BY city, route)
SELECT DISTINCT t.city, t.service_date, t.bus_code, prof.shape_id, prof.route, prof.is_round,
       prof.tolerance_m, n.n_shapes
FROM t JOIN prof ON prof.city = t.city AND prof.route = t.bus_route
JOIN n ON n.city = prof.city AND n.route = prof.route
WHERE t.has_shape
"""

_CANDIDATE = "city, service_date, bus_code, shape_id"

TERMINAL_VISITS_SQL = f"""
WITH t AS ({_TRAJECTORY_ROWS_SQL}),
prof AS ({PROFILE_SHAPES_SQL}),
near AS (
  SELECT t.city, t.service_date, t.bus_code, prof.shape_id, t.gps_id, t.idx, t."timestamp",
         prof.tolerance_m, prof.is_round,
         {_HAVERSINE_SQL.format(a1="t.latitude", a2="t.longitude", b1="prof.start_lat", b2="prof.start_lon")} AS ds,
         {_HAVERSINE_SQL.format(a1="t.latitude", a2="t.longitude", b1="prof.end_lat", b2="prof.end_lon")} AS de
  FROM t JOIN prof ON prof.city = t.city AND prof.route = t.bus_route
  WHERE t.has_shape AND (t.line_code IS NULL OR t.line_code <> 'REC')
), sided AS (
  SELECT *, CASE WHEN ds < tolerance_m THEN 'start'
                 WHEN de < tolerance_m THEN CASE WHEN is_round THEN 'start' ELSE 'end' END END AS side,
            CASE WHEN ds < tolerance_m THEN ds ELSE de END AS distance_m
  FROM near
), g AS (
  SELECT *, (lag("timestamp") OVER w IS NULL
             OR date_diff('second', lag("timestamp") OVER w, "timestamp") > 600) AS gap
  FROM sided WHERE side IS NOT NULL
  WINDOW w AS (PARTITION BY {_CANDIDATE} ORDER BY idx)
), o AS (
  SELECT *, CASE WHEN gap AND NOT coalesce(lag(idx) OVER w = idx - 1 AND lag(gap) OVER w
                                           AND lag(side) OVER w = side, false)
                 THEN 1 ELSE 0 END AS opens
  FROM g WINDOW w AS (PARTITION BY {_CANDIDATE} ORDER BY idx)
)
SELECT city, service_date, bus_code, shape_id, gps_id, idx, side, distance_m,
       CAST(sum(opens) OVER (PARTITION BY {_CANDIDATE} ORDER BY idx
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS visit
FROM o
"""

VISIT_ANCHORS_SQL = f"""
SELECT city, service_date, bus_code, shape_id, visit, side, idx, gps_id, distance_m
FROM (SELECT *, row_number() OVER (PARTITION BY {_CANDIDATE}, visit, side
                                   ORDER BY distance_m, idx) AS rn
      FROM ({TERMINAL_VISITS_SQL}))
WHERE rn = 1
"""

LOOP_TRIPS_SQL = f"""
WITH a AS ({VISIT_ANCHORS_SQL}),
loops AS (SELECT city, service_date, bus_code, shape_id FROM a GROUP BY ALL
          HAVING count(DISTINCT side) = 1 AND count(*) >= 2),
k AS (
  SELECT a.*, row_number() OVER w AS k, lead(idx) OVER w AS next_idx
  FROM a JOIN loops USING (city, service_date, bus_code, shape_id)
  WINDOW w AS (PARTITION BY {_CANDIDATE} ORDER BY idx)
)
SELECT city, service_date, bus_code, shape_id, CAST(k AS INTEGER) AS trip_seq,
       CAST(idx + CASE WHEN k > 1 THEN 1 ELSE 0 END AS INTEGER) AS first_idx,
       CAST(next_idx AS INTEGER) AS last_idx, 'NO_PROBLEM' AS status
FROM k WHERE next_idx IS NOT NULL
"""
