"""GTFS-like network tables: feed versions, stops and the shape-to-stop map.

Network tables are small next to the ping, passage and plan tables and
grow only slowly.  Joins against them are left to Spark, which broadcasts
them while their measured size stays under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffled join
beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def feed_in_force(days: DataFrame, feeds: DataFrame, city_col: str = "city",
                  date_col: str = "service_date") -> DataFrame:
    """``days`` with ``feed_id``: the feed of the same city valid on the day.

    ``valid_to`` is inclusive and null means open-ended, so a cut-off day
    belongs to the feed that ends on it; with several matches the latest
    ``valid_from`` wins, with none ``feed_id`` is null.  ``days`` must be
    distinct on ``(city, date)``.
    """
    f = feeds.select(F.col("city").alias("__fcity"), "feed_id", "valid_from", "valid_to")
    cond = ((F.col(city_col) == F.col("__fcity"))
            & (F.col("valid_from") <= F.col(date_col))
            & (F.col("valid_to").isNull() | (F.col(date_col) <= F.col("valid_to"))))
    keys = [city_col, date_col]
    joined = days.select(*keys).join(f, cond, "left")
    best = F.max_by("feed_id", F.struct("valid_from", "feed_id")).alias("feed_id")
    return joined.groupBy(*keys).agg(best)


def with_feed(df: DataFrame, feeds: DataFrame, city: str, date_col: str,
              name: str = "feed_id") -> DataFrame:
    """``df`` with the feed of ``city`` in force on each row's date.

    Overlapping versions are first resolved into periods with one feed each.
    There are as many periods as published versions, so the periods travel to
    the rows: ``df`` is read once and never shuffled by its date, which would
    put each day's rows in one task.
    """
    own = feeds.filter(F.col("city") == city)
    starts = own.select("city", F.col("valid_from").alias("since")).union(
        own.filter(F.col("valid_to").isNotNull()).select("city", F.date_add("valid_to", 1))).distinct()
    until = F.lead("since").over(Window.partitionBy("city").orderBy("since"))
    periods = feed_in_force(starts, feeds, "city", "since").withColumn("until", until).select(
        F.col("since").alias("__valid_from"), F.col("until").alias("__valid_to"), F.col("feed_id").alias(name))
    held = (F.col(date_col) >= F.col("__valid_from")) & (
        F.col("__valid_to").isNull() | (F.col(date_col) < F.col("__valid_to")))
    return df.join(F.broadcast(periods), held, "left").drop("__valid_from", "__valid_to")


def attach_stop_columns(df: DataFrame, stops: DataFrame, feeds: DataFrame, city: str,
                        date_col: str, stop_cols: dict[str, str],
                        fields: dict[str, str]) -> DataFrame:
    """Add stop attributes from the feed in force on ``date_col``.

    ``stop_cols`` maps a prefix to a stop-id column of ``df``; ``fields``
    maps a ``stops`` column to a suffix.  For prefix ``from`` and field
    ``stop_lat -> stop_lat`` the new column is ``from_stop_lat``.  Values are
    null when the id is null or absent from that feed.
    """
    out = with_feed(df, feeds, city, date_col, "__feed")
    st = stops.filter(F.col("city") == city)
    for prefix, id_col in stop_cols.items():
        side = st.select(F.col("feed_id").alias(f"__{prefix}_feed"),
                         F.col("stop_id").alias(f"__{prefix}_id"),
                         *[F.col(src).alias(f"{prefix}_{dst}") for src, dst in fields.items()])
        cond = ((F.col("__feed") == F.col(f"__{prefix}_feed"))
                & (F.col(id_col) == F.col(f"__{prefix}_id")))
        out = out.join(side, cond, "left").drop(f"__{prefix}_feed", f"__{prefix}_id")
    return out.drop("__feed")


def shape_stop_map(shape_stops: DataFrame) -> DataFrame:
    """The stop served at each shape vertex; two stops on one vertex keep the larger id."""
    return (shape_stops.groupBy("city", "shape_id", "shape_pt_sequence")
            .agg(F.max("stop_id").alias("stop_id")))
