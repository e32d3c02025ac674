"""Jobs over the raw feeds and network tables: normalisation, service days,
feed versions, planner ingestion, stop passages and planner requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busweave.functions.geo import geodesic_m, haversine_m
from busweave.functions.times import add_seconds
from busweave.session import run_folder
from busweave.sources import gps, network, passages, planner, ticketing
from busweave.sources.tables import read_table

GPS_TABLES = {"cg": "gps_cg", "ctb": "gps_ctb", "rec": "gps_rec"}


def raw_gps(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three cities' raw feeds, read with their all-text schemas."""
    base = tables_dir.rstrip("/")
    return {city: gps.read_gps_feed(spark, f"{base}/{name}.parquet", gps.LAYOUTS[city],
                                    fmt="parquet")
            for city, name in GPS_TABLES.items()}


def normalize_gps_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed ping table for all cities, with service day and per-day ping ids."""
    return gps.normalize_feeds(raw_gps(spark, tables_dir))


def gps_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that cannot be used, with their file and the reason."""
    return gps.quarantine(raw_gps(spark, tables_dir))


def select_service_days(spark: SparkSession, tables_dir: str, start: str = "2019-04-01",
                        end: str = "2019-04-14", skip_sundays: bool = True) -> DataFrame:
    """Pings of an inclusive range of service days, Sundays skipped."""
    pings = normalize_gps_feeds(spark, tables_dir)
    keep = F.col("service_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    if skip_sundays:
        keep = keep & (F.weekday("service_date") != 6)
    return pings.filter(keep)


def assign_feed_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The network feed in force for each city and service day that has pings."""
    parts = []
    for city, df in raw_gps(spark, tables_dir).items():
        parts.append(gps.usable_pings(df, gps.LAYOUTS[city]).select("city", "service_date"))
    days = parts[0]
    for p in parts[1:]:
        days = days.unionByName(p)
    return network.feed_in_force(days.distinct(), read_table(spark, tables_dir, "feeds"))


def ingest_plan_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed planned legs, one answer per request, failed answers skipped."""
    return planner.ingest_responses(read_table(spark, tables_dir, "plan_responses"))


def plan_ingest_skips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skipped planner answers counted by reason."""
    return planner.skipped_responses(read_table(spark, tables_dir, "plan_responses"))


def write_planned_legs(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write planned legs partitioned by date (dynamic overwrite) and the skip counts."""
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    ingest_plan_responses(spark, tables_dir).write.mode("overwrite").partitionBy("date") \
        .parquet(f"{out_dir}/planned_legs")
    plan_ingest_skips(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/skipped")


def localize_planned_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned legs on local time with the ``otp_`` prefix and normalised routes."""
    return planner.localize_legs(ingest_plan_responses(spark, tables_dir))


def merge_plan_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs of every planner answer merged to one row per leg signature."""
    responses = read_table(spark, tables_dir, "plan_responses")
    return planner.merge_batches(planner.every_response_legs(responses))


def clean_stop_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed, typed, de-duplicated stop passages."""
    return passages.clean_passages(read_table(spark, tables_dir, "passages"))


def export_stop_events_by_day(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Write stop passages (untimed rows kept) as one CSV folder per day, by default in a new run folder; return them."""
    rows = passages.all_passages(read_table(spark, tables_dir, "passages"))
    passages.write_passages_by_day(rows, out_dir or run_folder(spark, "stop_events"))
    return rows


def reload_exported_stop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the stop passages and read the timed ones back from the day folders."""
    out_dir = run_folder(spark, "stop_events")
    export_stop_events_by_day(spark, tables_dir, out_dir)
    return passages.read_passages_by_day(spark, out_dir)


def vehicle_boardings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-board taps (terminal turnstiles dropped), tap columns only."""
    return ticketing.vehicle_boardings(read_table(spark, tables_dir, "boardings"))


def departures_at_stops(spark: SparkSession, tables_dir: str,
                        origin_stops: list[int] | None = None) -> DataFrame:
    """Timed passages at chosen origin stops (default: stops that belong to a station)."""
    p = clean_stop_passages(spark, tables_dir)
    if origin_stops is not None:
        return p.filter(F.col("stopPointId").isin(origin_stops))
    stations = (read_table(spark, tables_dir, "stops").filter(F.col("parent_station").isNotNull())
                .select(F.col("stop_id").alias("stopPointId")).distinct())
    return p.join(stations, "stopPointId", "left_semi").select(*passages.PASSAGE_COLUMNS)


def _od_pairs(spark: SparkSession, tables_dir: str, city: str, origins: list[int] | None,
              destinations: list[int] | None) -> DataFrame:
    """Departures crossed with destination stops of the feed in force, with its ``feed_id``."""
    stops = read_table(spark, tables_dir, "stops").filter(F.col("city") == city)
    feeds = read_table(spark, tables_dir, "feeds")
    d = network.with_feed(departures_at_stops(spark, tables_dir, origins), feeds, city, "service_date")
    origin = stops.select(F.col("feed_id").alias("__of"), F.col("stop_id").alias("__os"),
                          F.col("stop_lat").alias("origin_lat"),
                          F.col("stop_lon").alias("origin_lon"))
    d = d.join(origin, (d.feed_id == origin["__of"]) & (d.stopPointId == origin["__os"]), "left")
    if destinations is not None:
        stops = stops.filter(F.col("stop_id").isin(destinations))
    dest = (stops.select(F.col("feed_id").alias("__df"), F.col("stop_id").alias("dest_stop_id"),
                         F.col("stop_lat").alias("dest_lat"), F.col("stop_lon").alias("dest_lon"))
            .dropDuplicates(["__df", "dest_stop_id"]))
    return d.join(dest, (d.feed_id == dest["__df"]) & (d.stopPointId != dest["dest_stop_id"]), "inner") \
        .withColumn("request_time", add_seconds("gps_datetime", -(3 * 3600 + 2 * 60)))


_OD_COLUMNS = ["service_date", "route", "busCode", "tripNum", "origin_stop_id", "departure_time",
               "dest_stop_id", "request_time", "origin_lat", "origin_lon", "dest_lat", "dest_lon"]


def od_requests(spark: SparkSession, tables_dir: str, city: str = "cg",
                origins: list[int] | None = None,
                destinations: list[int] | None = None) -> DataFrame:
    """Departures crossed with stops of the feed in force, 3 h 2 min earlier.

    ``origins`` and ``destinations`` choose stops; by default departures are
    those at stations and every stop is a destination.  Destinations are
    joined on the feed version, so each departure meets only its own feed's
    stops (a network table, bounded by the stop count).
    """
    return _od_pairs(spark, tables_dir, city, origins, destinations).withColumnsRenamed(
        {"stopPointId": "origin_stop_id", "gps_datetime": "departure_time"}).select(*_OD_COLUMNS)


def request_urls(requests: DataFrame, num_itineraries: int = 10,
                 max_walk_m: int = 1000) -> DataFrame:
    """Add the planner ``url`` to requests with ``router``, ``request_time`` and coordinates.

    The requests need ``origin_lat, origin_lon, dest_lat, dest_lon``;
    coordinates are written as the shortest text that reads back to the same
    double, date and time from ``request_time``.
    """
    s = lambda c: F.col(c).cast("string")
    url = F.concat(
        F.lit("routers/"), F.coalesce(F.col("router"), F.lit("null")), F.lit("/plan?fromPlace="),
        s("origin_lat"), F.lit(","), s("origin_lon"), F.lit("&toPlace="), s("dest_lat"),
        F.lit(","), s("dest_lon"), F.lit("&mode=TRANSIT,WALK&date="),
        F.date_format("request_time", "yyyy-MM-dd"), F.lit("&time="),
        F.date_format("request_time", "HH:mm:ss"),
        F.lit(f"&numItineraries={num_itineraries}&maxWalkingDistance={max_walk_m}"))
    return requests.withColumn("url", url)


def build_plan_requests(spark: SparkSession, tables_dir: str, city: str = "cg",
                        num_itineraries: int = 10, max_walk_m: int = 1000) -> DataFrame:
    """One planner request per tap with a next tap, from its stop to the next tap's stop."""
    b = read_table(spark, tables_dir, "boardings")
    ok = (F.col("next_o_boarding_id").isNotNull() & F.col("o_stop_lat").isNotNull()
          & F.col("o_stop_lon").isNotNull() & F.col("next_o_stop_lat").isNotNull()
          & F.col("next_o_stop_lon").isNotNull())
    taps = ticketing.one_row_per_tap(b.filter(ok))
    req = taps.select(
        F.col("o_boarding_id").alias("request_id"),
        add_seconds("o_boarding_datetime", -120).alias("request_time"),
        F.col("o_stop_lat").alias("origin_lat"), F.col("o_stop_lon").alias("origin_lon"),
        F.col("next_o_stop_lat").alias("dest_lat"), F.col("next_o_stop_lon").alias("dest_lon"),
    ).withColumn("service_date", F.to_date("request_time"))
    routed = network.with_feed(req, read_table(spark, tables_dir, "feeds"), city, "service_date", "router")
    r = request_urls(routed, num_itineraries, max_walk_m)
    return r.select("request_id", "service_date", "request_time", "router", "url")


def od_request_urls(spark: SparkSession, tables_dir: str, city: str = "cg",
                    num_itineraries: int = 100, origins: list[int] | None = None,
                    destinations: list[int] | None = None) -> DataFrame:
    """Planner URLs of the origin-destination requests, routed to the feed in force."""
    pairs = _od_pairs(spark, tables_dir, city, origins, destinations).withColumnsRenamed(
        {"stopPointId": "origin_stop_id", "gps_datetime": "departure_time", "feed_id": "router"})
    return request_urls(pairs.select(*_OD_COLUMNS, "router"), num_itineraries)


def write_plan_requests(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write planner requests partitioned by service date."""
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    build_plan_requests(spark, tables_dir).write.mode("overwrite").partitionBy("service_date") \
        .parquet(out_dir)


def shape_stop_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop served at each shape vertex."""
    return network.shape_stop_map(read_table(spark, tables_dir, "shape_stops"))


def _hops(spark: SparkSession, tables_dir: str, dist, name: str) -> DataFrame:
    from pyspark.sql import Window
    sp = read_table(spark, tables_dir, "shape_points")
    w = Window.partitionBy("city", "shape_id").orderBy("seq")
    nxt = sp.withColumns({"__nlat": F.lead("lat").over(w), "__nlon": F.lead("lon").over(w)})
    return nxt.select("city", "shape_id", "seq",
                      dist("lat", "lon", "__nlat", "__nlon").alias(name))


def hop_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Haversine metres from each shape vertex to the next."""
    return _hops(spark, tables_dir, haversine_m, "hop_m")


def ellipsoidal_hop_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WGS-84 geodesic metres from each shape vertex to the next."""
    return _hops(spark, tables_dir, geodesic_m, "geodesic_m")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables (registered as views under their
# names) that state what the jobs above return; tests compare the two.

_ROUTE_SQL = ("CASE WHEN length(regexp_replace({c}, '\\.0$', '')) < 3 "
              "THEN lpad(regexp_replace({c}, '\\.0$', ''), 3, '0') "
              "ELSE regexp_replace({c}, '\\.0$', '') END")

_INT_SQL = "CASE WHEN {c} ~ '^-?[0-9]+$' THEN TRY_CAST({c} AS {t}) END"

_PASSAGES_TYPED_SQL = f"""
SELECT DISTINCT
  TRY_CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS service_date,
  {_ROUTE_SQL.format(c="NULLIF(route, '-')")} AS route,
  {_INT_SQL.format(c="tripNum", t="INTEGER")} AS tripNum,
  NULLIF(shapeId, '-') AS shapeId,
  {_INT_SQL.format(c="shapeSequence", t="BIGINT")} AS shapeSequence,
  NULLIF(busCode, '-') AS busCode,
  {_INT_SQL.format(c="gpsPointId", t="BIGINT")} AS gpsPointId,
  {_INT_SQL.format(c="stopPointId", t="BIGINT")} AS stopPointId,
  CASE WHEN gps_datetime ~ '^\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}$'
       THEN try_strptime(gps_datetime, '%d-%m-%Y %H:%M:%S') END AS gps_datetime,
  NULLIF(problem, '-') AS problem
FROM passages
"""

EXPORT_STOP_EVENTS_SQL = _PASSAGES_TYPED_SQL

CLEAN_STOP_PASSAGES_SQL = f"SELECT * FROM ({_PASSAGES_TYPED_SQL}) WHERE gps_datetime IS NOT NULL"

VEHICLE_BOARDINGS_SQL = """
SELECT DISTINCT o_boarding_id, o_route, o_busCode, o_tripNum, o_stopPointId, o_stop_lat,
       o_stop_lon, o_boarding_datetime, o_gps_datetime
FROM boardings WHERE NOT coalesce(o_busCode ~ '^[0-9]+$', false)
"""

SHAPE_STOP_MAP_SQL = """
SELECT city, shape_id, shape_pt_sequence, max(stop_id) AS stop_id
FROM shape_stops GROUP BY city, shape_id, shape_pt_sequence
"""

HAVERSINE_SQL = ("2 * 6371000.0 * asin(sqrt(pow(sin(radians({b1} - {a1}) / 2), 2) + "
                  "cos(radians({a1})) * cos(radians({b1})) * pow(sin(radians({b2} - {a2}) / 2), 2)))")

HOP_DISTANCES_SQL = f"""
SELECT city, shape_id, seq,
       {HAVERSINE_SQL.format(a1="lat", a2="lon", b1="nlat", b2="nlon")} AS hop_m
FROM (SELECT *, lead(lat) OVER w AS nlat, lead(lon) OVER w AS nlon FROM shape_points
      WINDOW w AS (PARTITION BY city, shape_id ORDER BY seq))
"""

_PINGS_SQL = """
WITH raw AS (
  SELECT 'cg' AS city, vehicleId AS bus_code, lat AS lat_t, lon AS lon_t, positionTime AS t,
         routeId AS line_code,
         TRY_CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS service_date
  FROM gps_cg
  UNION ALL
  SELECT 'ctb', bus_code, lat, lon, "timestamp", route,
         TRY_CAST(replace(regexp_extract(source_file, '(\\d{4}_\\d{2}_\\d{2})', 1), '_', '-') AS DATE)
           - INTERVAL 1 DAY
  FROM gps_ctb
  UNION ALL
  SELECT 'rec', Unidad, CoordX, CoordY, Instante, Linea,
         TRY_CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)
  FROM gps_rec
), typed AS (
  SELECT city, CAST(service_date AS DATE) AS service_date, bus_code,
         TRY_CAST(lat_t AS DOUBLE) AS latitude, TRY_CAST(lon_t AS DOUBLE) AS longitude,
         CASE WHEN t ~ '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$'
              THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS "timestamp",
         line_code
  FROM raw
  WHERE trim(coalesce(lat_t, '')) <> '' AND trim(coalesce(lon_t, '')) <> ''
)
SELECT *, row_number() OVER (PARTITION BY city, service_date
          ORDER BY bus_code NULLS FIRST, "timestamp" NULLS FIRST, latitude NULLS FIRST,
                   longitude NULLS FIRST, line_code NULLS FIRST) AS gps_id
FROM typed
WHERE isfinite(latitude) AND isfinite(longitude) AND "timestamp" IS NOT NULL
  AND service_date IS NOT NULL
"""

NORMALIZE_GPS_FEEDS_SQL = _PINGS_SQL

SELECT_SERVICE_DAYS_SQL = f"""
SELECT * FROM ({_PINGS_SQL})
WHERE service_date BETWEEN DATE '2019-04-01' AND DATE '2019-04-14' AND isodow(service_date) <> 7
"""

ASSIGN_FEED_VERSION_SQL = f"""
WITH days AS (SELECT DISTINCT city, service_date FROM ({_PINGS_SQL}))
SELECT d.city, d.service_date,
       arg_max(f.feed_id, struct_pack(v := f.valid_from, id := f.feed_id)) AS feed_id
FROM days d LEFT JOIN feeds f
  ON f.city = d.city AND f.valid_from <= d.service_date
 AND (f.valid_to IS NULL OR d.service_date <= f.valid_to)
GROUP BY d.city, d.service_date
"""

_LEGS_TYPE = ('[{"legs":[{"mode":"VARCHAR","route":"VARCHAR","startTime":"BIGINT",'
              '"endTime":"BIGINT","from":{"stopId":"VARCHAR"},"to":{"stopId":"VARCHAR"}}]}]')

_STOP_NUM_SQL = ("CASE WHEN leg.mode = 'BUS' AND regexp_extract(leg.{s}.stopId, '^[^:]*:(.*)$', 1) "
                 "~ '^-?[0-9]+$' THEN TRY_CAST(regexp_extract(leg.{s}.stopId, '^[^:]*:(.*)$', 1) "
                 "AS BIGINT) END")

INGEST_PLAN_RESPONSES_SQL = f"""
WITH chosen AS (
  SELECT request_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
                                 ORDER BY requested_at DESC, body DESC) AS rn
    FROM plan_responses) WHERE rn = 1
), parsed AS (
  SELECT request_id, TRY_CAST(json_extract(body, '$.plan.date') AS BIGINT) AS pdate,
         from_json(json_extract(body, '$.plan.itineraries'), '{_LEGS_TYPE}') AS its
  FROM chosen
  WHERE json_valid(body) AND json_type(json_extract(body, '$.plan')) = 'OBJECT'
), its AS (
  SELECT request_id, pdate, unnest(its) AS it, generate_subscripts(its, 1) AS itinerary_id
  FROM parsed
), legs AS (
  SELECT request_id, pdate, itinerary_id, unnest(it.legs) AS leg,
         generate_subscripts(it.legs, 1) AS leg_id
  FROM its
)
SELECT CAST(make_timestamp(CAST(floor(pdate / 86400000.0) * 86400000000 AS BIGINT)) AS DATE) AS date,
       request_id AS user_trip_id, CAST(itinerary_id AS INTEGER) AS itinerary_id,
       CAST(leg_id AS INTEGER) AS leg_id,
       make_timestamp(leg.startTime * 1000) AS otp_start_time,
       make_timestamp(leg.endTime * 1000) AS otp_end_time,
       leg.mode AS mode, NULLIF(leg.route, '') AS route,
       {_STOP_NUM_SQL.format(s="from")} AS from_stop_id,
       {_STOP_NUM_SQL.format(s="to")} AS to_stop_id,
       (leg.endTime - leg.startTime) / 60000.0 AS otp_duration_mins
FROM legs
"""

LOCALIZE_PLANNED_LEGS_SQL = f"""
SELECT date AS otp_date, user_trip_id AS otp_user_trip_id, itinerary_id AS otp_itinerary_id,
       leg_id AS otp_leg_id, otp_start_time - INTERVAL 10800 SECOND AS otp_start_time,
       otp_end_time - INTERVAL 10800 SECOND AS otp_end_time, mode AS otp_mode,
       {_ROUTE_SQL.format(c="route")} AS otp_route,
       from_stop_id AS otp_from_stop_id, to_stop_id AS otp_to_stop_id, otp_duration_mins
FROM ({INGEST_PLAN_RESPONSES_SQL})
"""

DEPARTURES_AT_STOPS_SQL = f"""
SELECT * FROM ({CLEAN_STOP_PASSAGES_SQL})
WHERE stopPointId IN (SELECT stop_id FROM stops WHERE parent_station IS NOT NULL)
"""

OD_REQUESTS_SQL = f"""
WITH deps AS ({DEPARTURES_AT_STOPS_SQL}),
fv AS (SELECT d.service_date AS day,
              arg_max(f.feed_id, struct_pack(v := f.valid_from, id := f.feed_id)) AS feed_id
       FROM (SELECT DISTINCT service_date FROM deps) d LEFT JOIN feeds f
         ON f.city = 'cg' AND f.valid_from <= d.service_date
        AND (f.valid_to IS NULL OR d.service_date <= f.valid_to)
       GROUP BY d.service_date),
cg AS (SELECT * FROM stops WHERE city = 'cg')
SELECT d.service_date, d.route, d.busCode, d.tripNum, d.stopPointId AS origin_stop_id,
       d.gps_datetime AS departure_time, s.stop_id AS dest_stop_id,
       d.gps_datetime - INTERVAL 182 MINUTE AS request_time,
       o.stop_lat AS origin_lat, o.stop_lon AS origin_lon, s.stop_lat AS dest_lat, s.stop_lon AS dest_lon
FROM deps d JOIN fv ON fv.day = d.service_date
LEFT JOIN cg o ON o.feed_id = fv.feed_id AND o.stop_id = d.stopPointId
JOIN cg s ON s.feed_id = fv.feed_id AND s.stop_id <> d.stopPointId
"""

_EVERY_LEG_SQL = INGEST_PLAN_RESPONSES_SQL.replace(
    """  SELECT request_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
                                 ORDER BY requested_at DESC, body DESC) AS rn
    FROM plan_responses) WHERE rn = 1""", "  SELECT request_id, body FROM plan_responses")

MERGE_PLAN_BATCHES_SQL = f"""
SELECT date, user_trip_id, itinerary_id, leg_id, otp_start_time, otp_end_time, mode, route,
       from_stop_id, to_stop_id, otp_duration_mins
FROM (SELECT *, row_number() OVER (
        PARTITION BY date, user_trip_id, leg_id, otp_end_time, mode, route, otp_duration_mins,
                     from_stop_id, to_stop_id
        ORDER BY itinerary_id, otp_start_time) AS rn
      FROM ({_EVERY_LEG_SQL}))
WHERE rn = 1
"""
