"""Typed CSV readers for network, ticketing and planned-leg files.

Every file is read with an explicit schema (never inferred) and a header,
with ``-`` and empty fields as nulls, so a day's delivery can be loaded as
text files as well as staged Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHAPE_POINTS_SCHEMA = StructType.fromDDL(
    "shape_id string, route string, lat double, lon double, seq long, dist_traveled double, "
    "route_frequency string, city string")

SHAPE_STOPS_SCHEMA = StructType.fromDDL(
    "shape_id string, route_id string, trip_id string, stop_id long, arrival_time string, "
    "departure_time string, stop_sequence int, shape_dist_traveled double, "
    "shape_pt_sequence long, city string")

STOPS_SCHEMA = StructType.fromDDL(
    "feed_id string, stop_id long, stop_name string, stop_lat double, stop_lon double, "
    "parent_station long, city string")

FEEDS_SCHEMA = StructType.fromDDL(
    "feed_id string, city string, valid_from date, valid_to date, published_at timestamp_ntz")

BOARDINGS_SCHEMA = StructType.fromDDL(
    "cardNum long, o_boarding_id long, o_route string, o_busCode string, o_tripNum int, "
    "o_stopPointId long, o_stop_lat double, o_stop_lon double, "
    "o_boarding_datetime timestamp_ntz, o_gps_datetime timestamp_ntz, next_o_boarding_id long, "
    "next_o_stop_lat double, next_o_stop_lon double, next_o_boarding_datetime timestamp_ntz, "
    "next_o_gps_datetime timestamp_ntz")

PLANNED_LEGS_SCHEMA = StructType.fromDDL(
    "date date, user_trip_id long, itinerary_id int, leg_id int, otp_start_time timestamp_ntz, "
    "otp_end_time timestamp_ntz, mode string, route string, from_stop_id long, to_stop_id long, "
    "otp_duration_mins double")


def read_csv_table(spark: SparkSession, path: str, schema: StructType,
                   timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Read header CSV files at ``path`` with ``schema``; unparsable fields become null.

    Text is kept exactly as written (stop names may carry stray spaces).
    """
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .option("nullValue", "-").option("emptyValue", None)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", timestamp_format).option("dateFormat", "yyyy-MM-dd")
            .csv(path))


def read_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Shape vertices with route, cumulative distance and headway."""
    return read_csv_table(spark, path, SHAPE_POINTS_SCHEMA)


def read_shape_stops(spark: SparkSession, path: str) -> DataFrame:
    """Timetable stop calls mapped to shape vertices."""
    return read_csv_table(spark, path, SHAPE_STOPS_SCHEMA)


def read_stops(spark: SparkSession, path: str) -> DataFrame:
    """Stops of every feed version, with parent stations."""
    return read_csv_table(spark, path, STOPS_SCHEMA)


def read_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Network feed versions and their validity."""
    return read_csv_table(spark, path, FEEDS_SCHEMA)


def read_boardings(spark: SparkSession, path: str) -> DataFrame:
    """Fare-card taps paired with the card's next tap."""
    return read_csv_table(spark, path, BOARDINGS_SCHEMA)


def read_planned_legs(spark: SparkSession, path: str) -> DataFrame:
    """Planned legs saved by an earlier ingestion run."""
    return read_csv_table(spark, path, PLANNED_LEGS_SCHEMA)
