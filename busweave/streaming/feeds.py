"""Streaming ingestion of GPS feeds, ticketing taps and planner answers.

Every job reads its source as a file stream with an explicit schema and
runs with ``availableNow`` triggers, so the same code serves a scheduled
catch-up run and a continuous one.  Sinks are exactly-once: file sinks for
appends, batch-keyed changelogs for aggregations.  Results do not depend
on arrival order, and no row is dropped for being late.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from busweave.functions.codes import is_terminal_code
from busweave.sources import gps, planner
from busweave.streaming.changelog import write_changelog


def stream_path(path: str) -> str:
    """A glob matching exactly ``path``, so a single file can be a stream source.

    File streams otherwise require a folder; a bracket around the last
    character matches the same name, file or folder.
    """
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files: int | None = None) -> DataFrame:
    """A file stream over ``path`` with an explicit schema."""
    r = spark.readStream.schema(schema).format(fmt)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if fmt == "csv":
        r = r.option("header", True)
    return r.load(stream_path(path))


def gps_streams(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """The cities' feeds as one typed stream with the quarantine ``reason`` column."""
    parts = []
    for city, path in paths.items():
        layout = gps.LAYOUTS[city]
        raw = read_stream(spark, path, layout.schema(with_source_file=True), fmt)
        parts.append(gps._typed(raw, layout))
    return reduce(DataFrame.unionByName, parts)


def start_ping_ingest(spark: SparkSession, paths: dict[str, str], out: str,
                      quarantine: str, checkpoint: str) -> list[StreamingQuery]:
    """Append usable pings (partitioned by city and day) and quarantined rows."""
    typed = gps_streams(spark, paths)
    pings = typed.filter(F.col("reason").isNull()).select(*gps.PING_COLUMNS)
    bad = typed.filter(F.col("reason").isNotNull()).select(
        "city", "source_file", "reason", "bus_code", "line_code")
    q1 = (pings.writeStream.format("parquet").partitionBy("city", "service_date")
          .option("path", out).option("checkpointLocation", f"{checkpoint}/pings")
          .trigger(availableNow=True).start())
    q2 = (bad.writeStream.format("parquet").partitionBy("city")
          .option("path", quarantine).option("checkpointLocation", f"{checkpoint}/quarantine")
          .trigger(availableNow=True).start())
    return [q1, q2]


def start_ping_dedup(spark: SparkSession, path: str, out: str, checkpoint: str) -> StreamingQuery:
    """Append each Campina Grande record id once (state keeps the ids seen)."""
    raw = read_stream(spark, path, gps.CAMPINA_GRANDE.schema(with_source_file=True))
    cols = ["_id", "vehicleId", "routeId", "positionTime", "lat", "lon", "source_file"]
    firsts = raw.dropDuplicates(["_id"]).select(*cols)
    return (firsts.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_live_positions(pings: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Per bus-day: the latest position (ties: larger lat, lon, line) and the ping count."""
    last = F.max(F.struct("timestamp", "latitude", "longitude", "line_code")).alias("l")
    agg = pings.groupBy("city", "service_date", "bus_code").agg(
        last, F.count(F.lit(1)).alias("n_pings"))
    shaped = agg.select("city", "service_date", "bus_code", F.col("l.timestamp").alias("last_seen"),
                        "l.latitude", "l.longitude", "l.line_code", "n_pings")
    return write_changelog(shaped, out, checkpoint)


def start_route_activity(pings: DataFrame, out: str, checkpoint: str, minutes: int = 10) -> StreamingQuery:
    """Append each batch's distinct pings with their line and ten-minute window.

    The query keeps no state, so a row counts however late it arrives;
    :func:`route_activity` counts over the batches written so far.
    """
    window = F.window("timestamp", f"{minutes} minutes").start
    seen = pings.select("city", "line_code", window.cast("timestamp_ntz").alias("window_start"),
                        "bus_code", "timestamp", "latitude", "longitude")
    return write_changelog(seen, out, checkpoint, transform=DataFrame.distinct)


def route_activity(log: DataFrame) -> DataFrame:
    """Distinct pings and buses per city, line and window, whichever batches they came in."""
    per_bus = log.drop("batch_id").distinct().groupBy("city", "line_code", "window_start", "bus_code").agg(
        F.count(F.lit(1)).alias("n"))
    return per_bus.groupBy("city", "line_code", "window_start").agg(
        F.sum("n").alias("n_pings"), F.count(F.lit(1)).alias("n_buses"))


def start_taps_per_stop_hour(spark: SparkSession, path: str, schema: StructType, out: str,
                             checkpoint: str) -> StreamingQuery:
    """Append each batch's distinct taps with their stop and hour, without state; see :func:`taps_per_stop_hour`."""
    hour = F.date_trunc("hour", "o_boarding_datetime").cast("timestamp_ntz")
    taps = read_stream(spark, path, schema).select(
        "o_stopPointId", hour.alias("hour_start"), "cardNum", "o_boarding_id",
        is_terminal_code(F.col("o_busCode")).alias("terminal"))
    return write_changelog(taps, out, checkpoint, transform=DataFrame.distinct)


def taps_per_stop_hour(log: DataFrame) -> DataFrame:
    """Taps, distinct cards and terminal taps per stop and hour, whichever batches they came in."""
    taps = log.groupBy("o_stopPointId", "hour_start", "cardNum", "o_boarding_id").agg(F.max("terminal").alias("terminal"))
    cards = taps.groupBy("o_stopPointId", "hour_start", "cardNum").agg(
        F.count(F.lit(1)).alias("taps"), F.count_if("terminal").alias("at_terminals"))
    return cards.groupBy("o_stopPointId", "hour_start").agg(
        F.sum("taps").alias("n_taps"), F.count("cardNum").alias("n_cards"), F.sum("at_terminals").alias("n_terminal"))


def start_plan_legs(spark: SparkSession, path: str, schema: StructType, out: str,
                    checkpoint: str) -> StreamingQuery:
    """Append the best answer of each request in a batch with its legs (none for failed answers).

    No answer is held in state; :func:`plan_legs` lets a re-sent request replace its earlier legs.
    """
    def to_legs(batch: DataFrame) -> DataFrame:
        best = batch.groupBy("request_id").agg(F.max(F.struct("requested_at", "body")).alias("r"))
        chosen = best.select("request_id", "r.requested_at", "r.body")
        legs = planner.flatten_legs(planner.parse_bodies(chosen))
        packed = legs.groupBy(F.col("user_trip_id").alias("request_id")).agg(
            F.collect_list(F.struct(*planner.LEG_COLUMNS)).alias("legs"))
        return chosen.join(packed, "request_id", "left").select(
            "request_id", "requested_at", "body",
            F.coalesce("legs", F.array().cast(packed.schema["legs"].dataType)).alias("legs"))

    return write_changelog(read_stream(spark, path, schema), out, checkpoint, transform=to_legs)


def plan_legs(log: DataFrame) -> DataFrame:
    """The legs of every request's latest answer (of equally late ones, the larger body)."""
    latest = log.groupBy("request_id").agg(F.max_by("legs", F.struct("requested_at", "body")).alias("legs"))
    return latest.select(F.inline("legs"))
