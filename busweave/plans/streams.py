"""Streaming jobs run to completion over a data folder's tables.

Each function starts its streaming queries on fresh output and checkpoint
folders under the session's checkpoint root, waits until every available
file is processed, and returns the resulting table as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busweave.plans.feeds import GPS_TABLES
from busweave.session import run_folder
from busweave.sources import gps
from busweave.streaming import feeds as sf
from busweave.streaming.changelog import current_rows


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _wait(queries) -> None:
    for q in queries:
        q.awaitTermination()


def _pings_table(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    paths = {city: _path(tables_dir, name) for city, name in GPS_TABLES.items()}
    _wait(sf.start_ping_ingest(spark, paths, f"{run}/pings", f"{run}/quarantine",
                               f"{run}/checkpoints"))
    return spark.read.parquet(f"{run}/pings")


def stream_ingest_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pings appended as feed files arrive, unusable rows quarantined."""
    run = run_folder(spark, "stream_ingest_pings")
    return _pings_table(spark, tables_dir, run).select(*gps.PING_COLUMNS)


def stream_ping_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Campina Grande record id once, from the live feed."""
    run = run_folder(spark, "stream_ping_dedup")
    sf.start_ping_dedup(spark, _path(tables_dir, "gps_cg"), f"{run}/out",
                        f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/out")


def _ping_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = {city: _path(tables_dir, name) for city, name in GPS_TABLES.items()}
    return sf.gps_streams(spark, paths).filter(F.col("reason").isNull()).select(*gps.PING_COLUMNS)


def live_vehicle_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest position and ping count of every bus-day, kept current."""
    run = run_folder(spark, "live_vehicle_positions")
    sf.start_live_positions(_ping_stream(spark, tables_dir), f"{run}/log",
                            f"{run}/checkpoint").awaitTermination()
    return current_rows(spark, f"{run}/log", ["city", "service_date", "bus_code"])


def stream_route_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pings and buses per route and ten-minute window of position time."""
    run = run_folder(spark, "stream_route_activity")
    sf.start_route_activity(_ping_stream(spark, tables_dir), f"{run}/log",
                            f"{run}/checkpoint").awaitTermination()
    return sf.route_activity(spark.read.parquet(f"{run}/log"))


def stream_taps_per_stop_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taps, distinct cards and terminal taps per stop and hour, as taps arrive."""
    run = run_folder(spark, "stream_taps_per_stop_hour")
    path = _path(tables_dir, "boardings")
    schema = spark.read.parquet(path).schema
    sf.start_taps_per_stop_hour(spark, path, schema, f"{run}/log",
                                f"{run}/checkpoint").awaitTermination()
    return sf.taps_per_stop_hour(spark.read.parquet(f"{run}/log"))


def stream_plan_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned legs kept current as planner answers arrive; re-sent requests replace theirs."""
    run = run_folder(spark, "stream_plan_legs")
    path = _path(tables_dir, "plan_responses")
    schema = spark.read.parquet(path).schema
    sf.start_plan_legs(spark, path, schema, f"{run}/log", f"{run}/checkpoint").awaitTermination()
    return sf.plan_legs(spark.read.parquet(f"{run}/log"))
