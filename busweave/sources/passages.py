"""Stop passages as the matcher writes them and the inference stage reads them.

The matcher's text output marks missing values with ``-`` and times as
``dd-MM-yyyy HH:mm:ss``.  Reading types every column, normalises route
codes and removes repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busweave.functions.codes import normalize_route
from busweave.functions.times import parse_dmy_seconds

PASSAGE_COLUMNS = ["service_date", "route", "tripNum", "shapeId", "shapeSequence", "busCode",
                   "gpsPointId", "stopPointId", "gps_datetime", "problem"]


def _value(name: str) -> F.Column:
    c = F.col(name)
    return F.when(c != "-", c)


def typed_passages(raw: DataFrame, more: dict[str, F.Column] | None = None) -> DataFrame:
    """All passages typed; untimed rows keep a null ``gps_datetime``.  ``more`` names further columns to derive."""
    day = F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1)
    return raw.select(
        F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd").alias("service_date"),
        normalize_route(_value("route")).alias("route"),
        _value("tripNum").try_cast("int").alias("tripNum"),
        _value("shapeId").alias("shapeId"),
        _value("shapeSequence").try_cast("long").alias("shapeSequence"),
        _value("busCode").alias("busCode"),
        _value("gpsPointId").try_cast("long").alias("gpsPointId"),
        _value("stopPointId").try_cast("long").alias("stopPointId"),
        parse_dmy_seconds(F.col("gps_datetime")).alias("gps_datetime"),
        _value("problem").alias("problem"),
        *[column.alias(name) for name, column in (more or {}).items()],
    )


def clean_passages(raw: DataFrame) -> DataFrame:
    """Timed passages only, typed, one row per distinct converted row."""
    return typed_passages(raw).filter(F.col("gps_datetime").isNotNull()).distinct()


def all_passages(raw: DataFrame) -> DataFrame:
    """Every distinct converted passage, untimed ones included."""
    return typed_passages(raw).distinct()


# Text survives exactly: every value is quoted, quotes are doubled, outer spaces stay, and "-" stands for null alone.
_CSV = {"header": True, "nullValue": "-", "quote": '"', "escape": '"',
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_passages_by_day(passages: DataFrame, path: str) -> None:
    """One header CSV folder per service day; nulls as ``-``, times ``dd-MM-yyyy HH:mm:ss``.

    Rows are hashed by day and bus, so each bus's rows land in one file,
    where they are sorted untimed first, then by time; rows without a bus
    are spread by their stop.  Days are written with dynamic partition
    overwrite: rewriting a day replaces only it.
    """
    no_bus = F.when(F.col("busCode").isNull(), F.xxhash64("shapeId", "shapeSequence", "stopPointId"))
    out = (passages.repartition("service_date", "busCode", no_bus)
           .sortWithinPartitions("service_date", "busCode",
                                 F.col("gps_datetime").asc_nulls_first(), "tripNum",
                                 "shapeSequence")
           .select("service_date", "route", "tripNum", "shapeId", "shapeSequence", "busCode",
                   "gpsPointId", "stopPointId",
                   F.date_format("gps_datetime", "dd-MM-yyyy HH:mm:ss").alias("gps_datetime"),
                   "problem"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("service_date")
     .options(**_CSV, quoteAll=True, emptyValue="").csv(path))


def read_passages_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Timed passages from the day folders that :func:`write_passages_by_day` writes."""
    schema = ("route string, tripNum int, shapeId string, shapeSequence long, busCode string, gpsPointId long, "
              "stopPointId long, gps_datetime string, problem string, service_date date")
    rows = spark.read.schema(schema).options(**_CSV, multiLine=True).csv(path)
    timed = rows.withColumn("gps_datetime", parse_dmy_seconds(F.col("gps_datetime")))
    return timed.filter("gps_datetime IS NOT NULL").select(*PASSAGE_COLUMNS)
