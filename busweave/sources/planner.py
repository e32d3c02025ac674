"""Trip-planner answers: from raw JSON bodies to typed planned legs.

The planner is an external service; its answers arrive as a table of
``(request_id, requested_at, body)``.  Bodies are parsed with an explicit
JSON schema, failed or unreadable answers are counted and skipped, and
each itinerary leg becomes one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busweave.functions.codes import normalize_route
from busweave.functions.times import add_seconds, epoch_millis_to_date, epoch_millis_to_ntz

# The parts of a planner answer that the legs need.  `_corrupt_record`
# receives bodies that are not valid JSON.
PLAN_BODY_SCHEMA = (
    "plan struct<date: bigint, itineraries: array<struct<legs: array<struct<"
    "mode: string, route: string, startTime: bigint, endTime: bigint, "
    "from: struct<stopId: string>, to: struct<stopId: string>>>>>>, "
    "_corrupt_record string"
)

LEG_COLUMNS = ["date", "user_trip_id", "itinerary_id", "leg_id", "otp_start_time",
               "otp_end_time", "mode", "route", "from_stop_id", "to_stop_id",
               "otp_duration_mins"]

# Planner times are three hours ahead of the local wall clock.
PLANNER_CLOCK_OFFSET_S = 10_800


def latest_responses(responses: DataFrame) -> DataFrame:
    """One answer per request: the latest ``requested_at``, ties to the greater body."""
    best = F.max(F.struct("requested_at", "body")).alias("r")
    return (responses.groupBy("request_id").agg(best)
            .select("request_id", "r.requested_at", "r.body"))


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add ``parsed`` (the typed body) and ``status``: ok, unreadable or no_plan."""
    parsed = F.from_json("body", PLAN_BODY_SCHEMA,
                         {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"})
    out = responses.withColumn("parsed", parsed)
    status = (F.when(F.col("parsed._corrupt_record").isNotNull() | F.col("parsed").isNull(),
                     F.lit("unreadable"))
              .when(F.col("parsed.plan").isNull(), F.lit("no_plan"))
              .otherwise(F.lit("ok")))
    return out.withColumn("status", status)


def _stop_number(stop_id) -> F.Column:
    after_colon = F.regexp_extract(stop_id, r"^[^:]*:(.*)$", 1)
    return F.when(stop_id.contains(":"), after_colon.try_cast("long"))


def flatten_legs(parsed: DataFrame) -> DataFrame:
    """One row per ``plan.itineraries[].legs[]`` element, with 1-based ids."""
    its = parsed.filter(F.col("status") == "ok").select(
        F.col("request_id").alias("user_trip_id"),
        F.col("parsed.plan.date").alias("plan_date"),
        F.posexplode("parsed.plan.itineraries").alias("it_pos", "it"),
    )
    legs = its.select("user_trip_id", "plan_date", (F.col("it_pos") + 1).alias("itinerary_id"),
                      F.posexplode("it.legs").alias("leg_pos", "leg"))
    is_bus = F.col("leg.mode") == "BUS"
    return legs.select(
        epoch_millis_to_date(F.col("plan_date")).alias("date"),
        F.col("user_trip_id").cast("long"),
        F.col("itinerary_id").cast("int"),
        (F.col("leg_pos") + 1).cast("int").alias("leg_id"),
        epoch_millis_to_ntz(F.col("leg.startTime")).alias("otp_start_time"),
        epoch_millis_to_ntz(F.col("leg.endTime")).alias("otp_end_time"),
        F.col("leg.mode").alias("mode"),
        F.nullif(F.col("leg.route"), F.lit("")).alias("route"),
        F.when(is_bus, _stop_number(F.col("leg.from.stopId"))).alias("from_stop_id"),
        F.when(is_bus, _stop_number(F.col("leg.to.stopId"))).alias("to_stop_id"),
        ((F.col("leg.endTime") - F.col("leg.startTime")) / F.lit(60_000.0)).alias(
            "otp_duration_mins"),
    )


def ingest_responses(responses: DataFrame) -> DataFrame:
    """Typed planned legs from raw answers, one answer per request."""
    return flatten_legs(parse_bodies(latest_responses(responses)))


def skipped_responses(responses: DataFrame) -> DataFrame:
    """How many chosen answers were skipped, by reason (unreadable, no_plan)."""
    return (parse_bodies(latest_responses(responses)).filter(F.col("status") != "ok")
            .groupBy(F.col("status").alias("reason")).agg(F.count(F.lit(1)).alias("n")))


def merge_batches(*batches: DataFrame) -> DataFrame:
    """Union legs of several planner batches; one row per leg signature.

    The signature is date, trip, leg id, end time, mode, route, duration and
    both stops (nulls equal); the row with the smallest itinerary id is kept
    with its other columns unchanged.  Itinerary ids are not renumbered.
    """
    union = batches[0]
    for b in batches[1:]:
        union = union.unionByName(b)
    sig = ["date", "user_trip_id", "leg_id", "otp_end_time", "mode", "route",
           "otp_duration_mins", "from_stop_id", "to_stop_id"]
    first = F.min(F.struct("itinerary_id", "otp_start_time")).alias("f")
    return (union.groupBy(*sig).agg(first)
            .select(*sig, "f.itinerary_id", "f.otp_start_time").select(*LEG_COLUMNS))


def every_response_legs(responses: DataFrame) -> DataFrame:
    """Legs of every answer row, without choosing one answer per request."""
    return flatten_legs(parse_bodies(responses))


def localize_legs(legs: DataFrame, offset_s: int = PLANNER_CLOCK_OFFSET_S) -> DataFrame:
    """Planned legs on local wall-clock time, every column prefixed ``otp_`` once.

    Start and end move back ``offset_s`` seconds; the route is normalised.
    """
    def pre(c: str) -> str:
        return c if c.startswith("otp_") else f"otp_{c}"

    out = legs.select([F.col(c).alias(pre(c)) for c in legs.columns])
    return out.withColumns({
        "otp_start_time": add_seconds("otp_start_time", -offset_s),
        "otp_end_time": add_seconds("otp_end_time", -offset_s),
        "otp_route": normalize_route("otp_route"),
    })


def split_by_mode(legs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(bus_legs, walk_legs)``; legs of any other mode are dropped."""
    return legs.filter(F.col("otp_mode") == "BUS"), legs.filter(F.col("otp_mode") == "WALK")
