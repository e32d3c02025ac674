"""Trip-inference jobs over a data folder (planner answers, passages, taps, network)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busweave.functions.codes import is_terminal_code, normalize_route
from busweave.operators import inference as inf
from busweave.operators.matching import stop_events_as_passages
from busweave.plans.context import PLANNER_CITY, TransitData
from busweave.plans.feeds import CLEAN_STOP_PASSAGES_SQL, LOCALIZE_PLANNED_LEGS_SQL
from busweave.plans.matching import MatchingRun
from busweave.sources import network


def restrict_to_boardings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned legs requested from an on-board tap, and on-board taps that have a plan."""
    d = TransitData(spark, tables_dir)
    legs, taps = inf.restrict_to_boardings(d.planned, d.vehicle_taps)
    leg_rows = legs.select(F.lit("leg").alias("side"), F.col("otp_user_trip_id").alias("id"),
                           F.concat_ws(".", "otp_itinerary_id", "otp_leg_id").alias("leg_key"))
    tap_rows = taps.select(F.lit("tap").alias("side"), F.col("o_boarding_id").alias("id"),
                           F.lit(None).cast("string").alias("leg_key"))
    return leg_rows.unionByName(tap_rows).distinct()


def match_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bus of the leg's route at its origin stop that day, within 90 minutes."""
    d = TransitData(spark, tables_dir)
    return d.departures.select("otp_user_trip_id", "otp_itinerary_id", "otp_leg_id", "otp_route",
                               "bt_bus_code", "bt_trip_num", "bt_start_time",
                               "sched_obs_start_timediff")


def match_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each matched departure followed to the same bus trip at the destination stop."""
    d = TransitData(spark, tables_dir)
    return d.arrivals.select("otp_user_trip_id", "otp_itinerary_id", "otp_leg_id", "bt_bus_code",
                             "bt_trip_num", "bt_start_time", "bt_end_time",
                             "sched_obs_start_timediff", "sched_obs_end_timediff",
                             "bt_duration_mins")


def leg_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed options per planned leg: matched rides, and walk legs as they are."""
    return TransitData(spark, tables_dir).candidates.select(*inf.CANDIDATE_COLUMNS)


def nearest_leg_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per planned bus leg, the observed ride closest to the schedule."""
    return inf.nearest_leg_match(TransitData(spark, tables_dir).candidates)


def first_bus_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first bus leg of each planned itinerary."""
    return inf.first_bus_legs(TransitData(spark, tables_dir).planned).select(
        "otp_user_trip_id", "otp_itinerary_id", "otp_leg_id", "otp_route", "otp_from_stop_id",
        "otp_to_stop_id", "otp_start_time", "otp_end_time")


def _matches(d: TransitData) -> DataFrame:
    return inf.match_boardings(inf.first_bus_legs(d.planned), d.vehicle_taps)


def match_boardings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each itinerary's first bus leg matched to the tap it was planned for."""
    return _matches(TransitData(spark, tables_dir)).select(
        "otp_user_trip_id", "otp_itinerary_id", "otp_leg_id", "o_busCode", "o_tripNum",
        "o_boarding_datetime", "o_stopPointId")


def pin_first_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched itineraries with their first bus leg replaced by the tapped bus."""
    d = TransitData(spark, tables_dir)
    return inf.pin_first_legs(_matches(d), d.passages, d.candidates).select(
        "otp_user_trip_id", "otp_itinerary_id", "otp_leg_id", "otp_mode", "bt_bus_code",
        "bt_trip_num", "bt_start_time", "bt_end_time", "bt_duration_mins")


def complete_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen legs of itineraries in which every planned leg has an observed row."""
    return TransitData(spark, tables_dir).complete.select(*inf.CHOSEN_COLUMNS)


def choose_feasible_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest catchable bus per leg, chained leg by leg, with timed walks."""
    return TransitData(spark, tables_dir).chosen


def attach_stop_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feasible legs with the coordinates of both end stops in the feed in force."""
    return TransitData(spark, tables_dir).located.select(
        "otp_user_trip_id", "otp_itinerary_id", "otp_leg_id", "otp_from_stop_id",
        "otp_to_stop_id", "from_stop_lat", "from_stop_lon", "to_stop_lat", "to_stop_lon")


def attach_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feasible legs with the rider's card number and travel date."""
    d = TransitData(spark, tables_dir)
    return d.with_riders(d.feasible).select("otp_user_trip_id", "otp_itinerary_id",
                                            "otp_leg_id", "card_num", "date")


def summarize_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per itinerary: first and last bus stop, bus count, planned and observed span."""
    return TransitData(spark, tables_dir).summary


def validation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time gaps and geodesic distances between each itinerary and the rider's taps."""
    return TransitData(spark, tables_dir).metrics


def valid_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itineraries consistent with the rider's taps."""
    return TransitData(spark, tables_dir).valid.select(
        "trip_id", "otp_itinerary_id", "card_num", "start_diff", "obs_duration_mins",
        "origin_dist", "next_origin_dist")


def select_inferred_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card and tap, the valid itinerary with the shortest observed ride."""
    return TransitData(spark, tables_dir).inferred


def inferred_trip_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs of the inferred itineraries, for transfer analysis and export."""
    d = TransitData(spark, tables_dir)
    return inf.inferred_trip_legs(d.feasible, d.inferred).select(
        "card_num", "otp_user_trip_id", "otp_itinerary_id", "otp_leg_id", "otp_mode",
        "otp_route", "bt_bus_code", "bt_trip_num", "bt_start_time", "bt_end_time")


def write_inferred_trips(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write inferred trips and their legs per travel date; a rerun replaces only its dates."""
    d = TransitData(spark, tables_dir)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    legs = inf.inferred_trip_legs(d.rider_legs, d.inferred)
    trips = d.inferred.join(
        d.summary.select("trip_id", "otp_itinerary_id", "date"), ["trip_id", "otp_itinerary_id"])
    trips.write.mode("overwrite").partitionBy("date").parquet(f"{out_dir}/inferred_trips")
    legs.write.mode("overwrite").partitionBy("date").parquet(f"{out_dir}/inferred_trip_legs")


def distinct_observed_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leg candidates with repeated leg signatures removed."""
    return inf.distinct_observed_legs(TransitData(spark, tables_dir).candidates)


def drop_repeated_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feasible itineraries without a leg repeating an earlier itinerary's leg."""
    return inf.drop_repeated_itineraries(TransitData(spark, tables_dir).feasible).select(
        *inf.CHOSEN_COLUMNS)


def itineraries_with_leg_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leg and bus counts per feasible itinerary, flagging those without five legs."""
    return inf.itineraries_with_leg_count(TransitData(spark, tables_dir).feasible)


def penalty_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tap's validated itineraries ranked by start gap, duration and bus count."""
    d = TransitData(spark, tables_dir)
    return inf.penalty_rank(d.metrics, d.summary)


def within_schedule_tolerance(spark: SparkSession, tables_dir: str, leg_limit_s: int = 3_600,
                              boarding_limit_s: int = 1_800) -> DataFrame:
    """Bus legs within an hour of schedule at both ends, and itineraries boarding within 30 min."""
    d = TransitData(spark, tables_dir)
    legs = d.candidates.filter(
        (F.col("otp_mode") == "BUS") & (F.col("sched_obs_start_timediff") <= leg_limit_s)
        & (F.col("sched_obs_end_timediff") <= leg_limit_s))
    leg_rows = legs.select(F.lit("leg").alias("kind"), F.col("otp_user_trip_id").alias("id"),
                           "otp_itinerary_id", "otp_leg_id", "bt_bus_code", "bt_trip_num",
                           "bt_start_time")
    itin_rows = d.metrics.filter(F.col("start_diff") < boarding_limit_s).select(
        F.lit("itinerary").alias("kind"), F.col("trip_id").alias("id"), "otp_itinerary_id",
        F.lit(None).cast("int").alias("otp_leg_id"),
        F.lit(None).cast("string").alias("bt_bus_code"),
        F.lit(None).cast("int").alias("bt_trip_num"),
        F.lit(None).cast("timestamp_ntz").alias("bt_start_time"))
    return leg_rows.unionByName(itin_rows)


def match_terminal_boardings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminal-turnstile taps matched to first bus legs by station, with a route-021 check."""
    d = TransitData(spark, tables_dir)
    taps = d.boardings.filter(is_terminal_code(F.col("o_busCode"))).distinct()
    taps = taps.withColumn("__day", F.to_date("o_boarding_datetime"))
    taps = network.attach_stop_columns(taps, d.stops, d.feeds, "cg", "__day",
                                       {"tap": "o_stopPointId"},
                                       {"parent_station": "parent_station"})
    taps = taps.withColumn("station_id", F.coalesce("tap_parent_station", "o_stopPointId"))
    legs = network.attach_stop_columns(inf.first_bus_legs(d.planned), d.stops, d.feeds, "cg",
                                       "otp_date", {"otp_from": "otp_from_stop_id"},
                                       {"parent_station": "parent_station"})
    legs = legs.withColumn("__leg_station",
                           F.coalesce("otp_from_parent_station", "otp_from_stop_id"))
    t = taps.select("o_boarding_id", "o_busCode", "o_stopPointId", "station_id",
                    normalize_route("o_route").alias("__route"))
    cond = [legs.otp_user_trip_id == t.o_boarding_id, legs["__leg_station"] == t.station_id]
    j = legs.join(t, cond, "inner").filter(
        (F.col("__route") != "021") | (F.col("otp_route") == "021"))
    return j.select("otp_user_trip_id", "otp_itinerary_id", "otp_leg_id", "o_busCode",
                    "o_stopPointId", "station_id")


def attach_parent_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned legs with the parent station of both end stops in the feed in force."""
    d = TransitData(spark, tables_dir)
    out = network.attach_stop_columns(d.planned, d.stops, d.feeds, "cg", "otp_date",
                                      {"otp_from": "otp_from_stop_id", "otp_to": "otp_to_stop_id"},
                                      {"parent_station": "parent_station"})
    return out.select("otp_user_trip_id", "otp_itinerary_id", "otp_leg_id", "otp_from_stop_id",
                      "otp_to_stop_id", "otp_from_parent_station", "otp_to_parent_station")


def split_legs_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned legs tagged bus or walk; other modes dropped."""
    d = TransitData(spark, tables_dir)
    return d.planned.filter(F.col("otp_mode").isin("BUS", "WALK")).select(
        "otp_user_trip_id", "otp_itinerary_id", "otp_leg_id", F.col("otp_mode").alias("leg_kind"))


def realize_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Without fare cards: the real bus trips that realise each planned itinerary.

    Planned legs are matched to observed passages, the earliest catchable
    buses are chained with timed walks, only complete itineraries are kept,
    stop coordinates are attached and itineraries repeating an earlier plan
    of the same request are dropped.
    """
    d = TransitData(spark, tables_dir)
    return inf.drop_repeated_itineraries(d.located)


def infer_rider_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """With fare cards: the itinerary and buses each rider took, one trip per tap.

    Legs are restricted to on-board taps, matched to observed buses, the
    first bus leg is pinned to the tapped bus, the remaining legs are chained
    by feasibility, complete itineraries are validated against the rider's
    next tap, and the shortest valid itinerary per tap is the inferred trip.
    """
    _, summary, metrics = _tapped_itineraries(TransitData(spark, tables_dir))
    chosen_trips = inf.select_inferred_trips(inf.valid_itineraries(metrics))
    full = metrics.join(summary.select("trip_id", "otp_itinerary_id", "date", "num_transfers",
                                       "from_stop_id", "to_stop_id"),
                        ["trip_id", "otp_itinerary_id"])
    return chosen_trips.select("card_num", "trip_id", "otp_itinerary_id").join(
        full.drop("card_num"), ["trip_id", "otp_itinerary_id"])


def infer_rider_trips_on_matched_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rider trips inferred from the matcher's own stop events instead of stored passages.

    Ticketing and matcher number a bus's trips differently, so the tapped bus is followed to its next
    passage of the leg's last stop that day, whatever the trip.
    """
    events = MatchingRun(spark, tables_dir, cities=[PLANNER_CITY]).stop_events
    observed = stop_events_as_passages(events).withColumn("route", normalize_route("route"))
    d = TransitData(spark, tables_dir, observed=observed,
                    tables={"boardings": "gps_boardings", "plan_responses": "gps_plan_responses"})
    feasible, _, metrics = _tapped_itineraries(d, same_trip=False)
    trips = inf.select_inferred_trips(inf.valid_itineraries(metrics))
    last_ride = feasible.where("otp_mode = 'BUS'").groupBy(
        F.col("otp_user_trip_id").alias("trip_id"), "otp_itinerary_id").agg(
        F.max_by("bt_end_time", "otp_leg_id").alias("alighting_time"))
    taps = d.taps.select(F.col("o_boarding_id").alias("trip_id"), F.col("o_busCode").alias("bus_code"),
                         F.col("o_boarding_datetime").cast("timestamp_ntz").alias("boarding_time"))
    return trips.join(last_ride, ["trip_id", "otp_itinerary_id"]).join(taps, "trip_id").select(
        "card_num", "trip_id", "otp_itinerary_id", "bus_code", "boarding_time", "alighting_time", "obs_duration_mins")


def _tapped_itineraries(d: TransitData, same_trip: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Feasible legs, summaries and validation metrics of itineraries that start on the tapped bus."""
    planned, _ = inf.restrict_to_boardings(d.planned, d.vehicle_taps)
    planned = d.cut(planned)
    bus, walk = planned.filter(F.col("otp_mode") == "BUS"), planned.filter(F.col("otp_mode") == "WALK")
    deps = inf.departures(bus, d.passages, d.tolerance_minutes)
    cands = inf.leg_candidates(inf.arrivals(deps, d.passages), walk)
    matches = inf.match_boardings(inf.first_bus_legs(planned), d.vehicle_taps)
    pinned = d.cut(inf.pin_first_legs(matches, d.passages, cands, same_trip))
    pinned = inf.complete_itineraries(pinned, planned)
    chosen = inf.choose_feasible_legs(pinned)
    feasible = d.cut(inf.feasible_legs(chosen, planned))
    legs = d.with_riders(d.with_stop_locations(feasible))
    summary = d.cut(inf.summarize_itineraries(legs))
    return feasible, summary, d.cut(inf.validation_metrics(summary, d.taps))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements stating what the jobs above return (input tables are views).


SPLIT_LEGS_BY_MODE_SQL = f"""
SELECT otp_user_trip_id, otp_itinerary_id, otp_leg_id, otp_mode AS leg_kind
FROM ({LOCALIZE_PLANNED_LEGS_SQL}) WHERE otp_mode IN ('BUS', 'WALK')
"""

FIRST_BUS_LEGS_SQL = f"""
SELECT otp_user_trip_id, otp_itinerary_id, otp_leg_id, otp_route, otp_from_stop_id,
       otp_to_stop_id, otp_start_time, otp_end_time
FROM (SELECT *, row_number() OVER (PARTITION BY otp_user_trip_id, otp_itinerary_id
                                   ORDER BY otp_leg_id) AS rn
      FROM ({LOCALIZE_PLANNED_LEGS_SQL}) WHERE otp_mode = 'BUS')
WHERE rn = 1
"""

_DEPARTURES_SQL = f"""
SELECT l.*, p.busCode AS bt_bus_code, p.tripNum AS bt_trip_num, p.gps_datetime AS bt_start_time,
       abs(date_diff('second', l.otp_start_time, p.gps_datetime)) AS sched_obs_start_timediff
FROM ({LOCALIZE_PLANNED_LEGS_SQL}) l
JOIN (SELECT DISTINCT service_date, route, stopPointId, busCode, tripNum, gps_datetime
      FROM ({CLEAN_STOP_PASSAGES_SQL})) p
  ON p.service_date = l.otp_date AND p.route = l.otp_route AND p.stopPointId = l.otp_from_stop_id
WHERE l.otp_mode = 'BUS'
  AND abs(date_diff('second', l.otp_start_time, p.gps_datetime)) < 5400
"""

MATCH_DEPARTURES_SQL = f"""
SELECT otp_user_trip_id, otp_itinerary_id, otp_leg_id, otp_route, bt_bus_code, bt_trip_num,
       bt_start_time, sched_obs_start_timediff
FROM ({_DEPARTURES_SQL})
"""

_ARRIVALS_SQL = f"""
SELECT d.*, p.gps_datetime AS bt_end_time,
       abs(date_diff('second', d.otp_end_time, p.gps_datetime)) AS sched_obs_end_timediff,
       date_diff('second', d.bt_start_time, p.gps_datetime) / 60.0 AS bt_duration_mins
FROM ({_DEPARTURES_SQL}) d
JOIN (SELECT DISTINCT service_date, route, busCode, tripNum, stopPointId, gps_datetime
      FROM ({CLEAN_STOP_PASSAGES_SQL})) p
  ON p.service_date = d.otp_date AND p.route = d.otp_route AND p.busCode = d.bt_bus_code
 AND p.tripNum = d.bt_trip_num AND p.stopPointId = d.otp_to_stop_id
 AND p.gps_datetime > d.bt_start_time
"""

MATCH_ARRIVALS_SQL = f"""
SELECT otp_user_trip_id, otp_itinerary_id, otp_leg_id, bt_bus_code, bt_trip_num, bt_start_time,
       bt_end_time, sched_obs_start_timediff, sched_obs_end_timediff, bt_duration_mins
FROM ({_ARRIVALS_SQL})
"""

NEAREST_LEG_MATCH_SQL = f"""
SELECT otp_user_trip_id, otp_itinerary_id, otp_leg_id, bt_bus_code, bt_trip_num, bt_start_time,
       bt_end_time, sched_obs_start_timediff, sched_obs_end_timediff
FROM (SELECT *, row_number() OVER (
        PARTITION BY otp_user_trip_id, otp_itinerary_id, otp_leg_id
        ORDER BY sched_obs_start_timediff, sched_obs_end_timediff, bt_bus_code, bt_trip_num,
                 bt_start_time, bt_end_time) AS rn
      FROM ({_ARRIVALS_SQL}))
WHERE rn = 1
"""

RESTRICT_TO_BOARDINGS_SQL = f"""
WITH legs AS ({LOCALIZE_PLANNED_LEGS_SQL}),
taps AS (SELECT DISTINCT o_boarding_id FROM boardings
         WHERE NOT coalesce(o_busCode ~ '^[0-9]+$', false))
SELECT DISTINCT 'leg' AS side, otp_user_trip_id AS id,
       CAST(otp_itinerary_id AS VARCHAR) || '.' || CAST(otp_leg_id AS VARCHAR) AS leg_key
FROM legs WHERE otp_user_trip_id IN (SELECT o_boarding_id FROM taps)
UNION ALL
SELECT DISTINCT 'tap', o_boarding_id, CAST(NULL AS VARCHAR)
FROM taps WHERE o_boarding_id IN (SELECT otp_user_trip_id FROM legs)
"""

MATCH_BOARDINGS_SQL = f"""
SELECT l.otp_user_trip_id, l.otp_itinerary_id, l.otp_leg_id, t.o_busCode, t.o_tripNum,
       t.o_boarding_datetime, t.o_stopPointId
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY otp_user_trip_id, otp_itinerary_id
                                                  ORDER BY otp_leg_id) AS rn
                     FROM ({LOCALIZE_PLANNED_LEGS_SQL}) WHERE otp_mode = 'BUS') WHERE rn = 1) l
JOIN (SELECT DISTINCT o_boarding_id, o_route, o_busCode, o_tripNum, o_stopPointId,
                      o_boarding_datetime
      FROM boardings WHERE NOT coalesce(o_busCode ~ '^[0-9]+$', false)) t
  ON t.o_boarding_id = l.otp_user_trip_id AND t.o_stopPointId = l.otp_from_stop_id
 AND CASE WHEN length(regexp_replace(t.o_route, '\\.0$', '')) < 3
          THEN lpad(regexp_replace(t.o_route, '\\.0$', ''), 3, '0')
          ELSE regexp_replace(t.o_route, '\\.0$', '') END = l.otp_route
"""

LEG_CANDIDATES_SQL = f"""
SELECT otp_user_trip_id, otp_itinerary_id, otp_leg_id, otp_mode, otp_route, otp_start_time,
       otp_end_time, otp_duration_mins, bt_bus_code, bt_trip_num, bt_start_time, bt_end_time,
       sched_obs_start_timediff, sched_obs_end_timediff, bt_duration_mins
FROM ({_ARRIVALS_SQL})
UNION ALL
SELECT otp_user_trip_id, otp_itinerary_id, otp_leg_id, otp_mode, otp_route, otp_start_time,
       otp_end_time, otp_duration_mins, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM ({LOCALIZE_PLANNED_LEGS_SQL}) WHERE otp_mode = 'WALK'
"""

DISTINCT_OBSERVED_LEGS_SQL = f"""
SELECT DISTINCT otp_user_trip_id, otp_itinerary_id, otp_leg_id, otp_mode, otp_route,
       otp_start_time, otp_end_time, bt_bus_code, bt_trip_num, bt_start_time, bt_end_time,
       sched_obs_start_timediff, sched_obs_end_timediff
FROM ({LEG_CANDIDATES_SQL})
"""

_FEED_ON_SQL = """(SELECT d.{col} AS day, arg_max(f.feed_id, struct_pack(v := f.valid_from, id := f.feed_id)) AS feed_id
   FROM (SELECT DISTINCT {col} FROM {src}) d LEFT JOIN feeds f
     ON f.city = 'cg' AND f.valid_from <= d.{col} AND (f.valid_to IS NULL OR d.{col} <= f.valid_to)
   GROUP BY d.{col})"""

ATTACH_PARENT_STATIONS_SQL = f"""
WITH legs AS ({LOCALIZE_PLANNED_LEGS_SQL}),
fv AS {_FEED_ON_SQL.format(col="otp_date", src="legs")}
SELECT l.otp_user_trip_id, l.otp_itinerary_id, l.otp_leg_id, l.otp_from_stop_id, l.otp_to_stop_id,
       sf.parent_station AS otp_from_parent_station, st.parent_station AS otp_to_parent_station
FROM legs l LEFT JOIN fv ON fv.day = l.otp_date
LEFT JOIN stops sf ON sf.city = 'cg' AND sf.feed_id = fv.feed_id AND sf.stop_id = l.otp_from_stop_id
LEFT JOIN stops st ON st.city = 'cg' AND st.feed_id = fv.feed_id AND st.stop_id = l.otp_to_stop_id
"""
