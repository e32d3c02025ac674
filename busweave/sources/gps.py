"""The three city GPS layouts, read as text and normalised to one ping table.

Raw feeds arrive as one text file per service day.  Every layout is read
with an explicit all-text schema (never inferred), mapped to
``city, service_date, bus_code, latitude, longitude, timestamp, line_code``
and split into usable pings and quarantined rows with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from busweave.functions.times import parse_iso_seconds
from busweave.operators.numbering import number_rows


@dataclass(frozen=True)
class GpsLayout:
    """Column positions of one city's feed and how its file names carry the day."""

    city: str
    columns: tuple[str, ...]
    bus: str
    lat: str
    lon: str
    time: str
    line: str
    file_date: str          # regex with one group holding the date in the file name
    date_format: str        # Spark date pattern of that group
    day_shift: int = 0      # days to add to the file date to get the service day

    def schema(self, with_source_file: bool = False) -> StructType:
        names = list(self.columns) + (["source_file"] if with_source_file else [])
        return StructType([StructField(n, StringType(), True) for n in names])


# Field layouts of the three cities' feeds, in file column order.
CAMPINA_GRANDE = GpsLayout(
    city="cg",
    columns=("_id", "stopSequence", "diffLastUpdate", "bearing", "vehicleLabel", "stopId",
             "lon", "tripId", "positionTime", "routeId", "delay", "arrivalTime", "vehicleId",
             "tripStartTime", "tripHash", "percTravel", "lat"),
    bus="vehicleId", lat="lat", lon="lon", time="positionTime", line="routeId",
    file_date=r"(\d{4}-\d{2}-\d{2})", date_format="yyyy-MM-dd",
)
CURITIBA = GpsLayout(
    city="ctb",
    columns=("bus_code", "lat", "lon", "timestamp", "route"),
    bus="bus_code", lat="lat", lon="lon", time="timestamp", line="route",
    # Curitiba names each file one day after the service day it holds.
    file_date=r"(\d{4}_\d{2}_\d{2})", date_format="yyyy_MM_dd", day_shift=-1,
)
RECIFE = GpsLayout(
    city="rec",
    columns=("Unidad", "Instante", "Estado", "Comunica", "CoordX", "CoordY", "Linea", "Ruta",
             "Posicion", "Viaje", "Velocidad"),
    bus="Unidad", lat="CoordX", lon="CoordY", time="Instante", line="Linea",
    file_date=r"(\d{4}-\d{2}-\d{2})", date_format="yyyy-MM-dd",
)

LAYOUTS = {lay.city: lay for lay in (CAMPINA_GRANDE, CURITIBA, RECIFE)}

PING_COLUMNS = ["city", "service_date", "bus_code", "latitude", "longitude", "timestamp",
                "line_code"]


def read_gps_feed(spark: SparkSession, path: str, layout: GpsLayout,
                  fmt: str = "csv") -> DataFrame:
    """Read one layout's files as text, keeping the file name in ``source_file``.

    CSV files are read with a header and the layout's all-text schema;
    already-staged Parquet copies carry ``source_file`` as a column.
    """
    if fmt == "csv":
        df = (spark.read.schema(layout.schema()).option("header", True)
              .option("mode", "PERMISSIVE").option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False).csv(path))
        return df.withColumn("source_file", F.col("_metadata.file_name"))
    return spark.read.schema(layout.schema(with_source_file=True)).format(fmt).load(path)


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def service_date_from_file(source_file: Column, layout: GpsLayout) -> Column:
    """The service day a feed file holds, read from its name."""
    text = F.regexp_extract(source_file, layout.file_date, 1)
    day = F.try_to_date(F.when(text != "", text), layout.date_format)
    return F.date_add(day, layout.day_shift) if layout.day_shift else day


def _typed(raw: DataFrame, layout: GpsLayout) -> DataFrame:
    lat_text, lon_text = F.col(layout.lat), F.col(layout.lon)
    lat = lat_text.try_cast("double")
    lon = lon_text.try_cast("double")
    ts = parse_iso_seconds(F.col(layout.time))
    sdate = service_date_from_file(F.col("source_file"), layout)
    blank = lambda t: t.isNull() | (F.trim(t) == "")
    reason = (F.when(blank(lat_text) | blank(lon_text), F.lit("empty_coordinate"))
              .when(~_finite(lat) | ~_finite(lon), F.lit("bad_coordinate"))
              .when(ts.isNull(), F.lit("bad_time"))
              .when(sdate.isNull(), F.lit("bad_file_name")))
    return raw.select(
        F.lit(layout.city).alias("city"),
        sdate.alias("service_date"),
        F.col(layout.bus).alias("bus_code"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        ts.alias("timestamp"),
        F.col(layout.line).alias("line_code"),
        F.col("source_file"),
        reason.alias("reason"),
    )


def usable_pings(raw: DataFrame, layout: GpsLayout) -> DataFrame:
    """Typed pings of one layout, without ids; repeated rows are kept."""
    return _typed(raw, layout).filter(F.col("reason").isNull()).select(*PING_COLUMNS)


def quarantined_rows(raw: DataFrame, layout: GpsLayout) -> DataFrame:
    """Rows that cannot be used, with the city, their file and the reason."""
    return (_typed(raw, layout).filter(F.col("reason").isNotNull())
            .select("city", "source_file", "reason", "bus_code", "line_code"))


def assign_gps_ids(pings: DataFrame) -> DataFrame:
    """Number each city-day's pings from 1 by bus, time, latitude, longitude, line.

    The numbering is exact and dense but never sorts a whole day in one
    task: days are cut into bus-day splits first (see ``number_rows``), and
    the result stays hash-partitioned by bus-day, the key of the trajectory
    steps that follow.
    """
    order = [F.col(c).asc_nulls_first() for c in
             ("timestamp", "latitude", "longitude", "line_code")]
    split = ["bus_code"]
    return number_rows(pings, ["city", "service_date"], order, split, "gps_id")


def normalize_feeds(raws: dict[str, DataFrame]) -> DataFrame:
    """Union the cities' usable pings and give every city-day its ping ids."""
    parts = [usable_pings(df, LAYOUTS[city]) for city, df in raws.items()]
    return assign_gps_ids(reduce(DataFrame.unionByName, parts))


def quarantine(raws: dict[str, DataFrame]) -> DataFrame:
    """All cities' unusable rows."""
    parts = [quarantined_rows(df, LAYOUTS[city]) for city, df in raws.items()]
    return reduce(DataFrame.unionByName, parts)


def write_pings_by_day(raws: dict[str, DataFrame], out_path: str, quarantine_path: str,
                       finished: set[tuple[str, str]] | None = None) -> list[tuple[str, str]]:
    """Write pings partitioned by city and service day, and the quarantine beside them.

    Days listed in ``finished`` (``(city, 'yyyy-MM-dd')`` pairs, e.g. the
    partitions a stopped earlier run already committed) are skipped, so a
    rerun only rewrites unfinished days; each day's ids depend on that day
    alone, so the output equals one clean run.  Dynamic partition overwrite
    replaces only the days written.  Returns the days written.
    """
    pings = normalize_feeds(raws)
    days = {(r.city, r.service_date.isoformat())
            for r in pings.select("city", "service_date").distinct().collect()}
    todo = sorted(days - (finished or set()))
    if not todo:
        return []
    spark = pings.sparkSession
    wanted = spark.createDataFrame(todo, "city string, day string").select(
        "city", F.col("day").cast("date").alias("service_date"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (pings.join(wanted, ["city", "service_date"], "left_semi").repartition("city", "service_date", "bus_code")
     .write.mode("overwrite").partitionBy("city", "service_date").parquet(out_path))
    (quarantine(raws).write.mode("overwrite").partitionBy("city").parquet(quarantine_path))
    return todo
