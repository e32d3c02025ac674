"""Jobs that keep their results by day: resumable trip inference, and quantiles of any period from daily summaries."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busweave.functions.times import minutes_between
from busweave.operators import inference as inf
from busweave.plans.context import TransitData
from busweave.session import run_folder
from busweave.sources.days import DayStore

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
# Rank errors of a sketch this wide stay under 0.3 % of the values, also after merging.
SKETCH_WIDTH = 2048


def _days(df: DataFrame, column: str) -> list[date | None]:
    """The distinct days of a table, one for each day of the calendar at most."""
    return sorted((r[0] for r in df.select(column).distinct().collect()), key=lambda day: (day is not None, day or date.min))


def backfill_inferred_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            redo: Collection[date] = (), days_together: int = 7) -> DataFrame:
    """Infer rider trips for all days, and count what was written for each.

    ``out_dir`` keeps planned legs, inferred trips and their legs by planned day.  Days that an
    earlier run finished are left as they are, unless ``redo`` names them.  The others are inferred
    ``days_together`` at a time and then written and finished one by one, so a stopped run loses at most the
    inference of these days.  Without ``out_dir`` everything is written to a new folder.
    """
    store = DayStore(spark, out_dir or run_folder(spark, "inferred_trips"))
    planned = TransitData(spark, tables_dir).planned
    done = set(store.finished()) - set(redo)
    open_days = [day for day in _days(planned, "otp_date") + [d for d in redo if d not in done] if day not in done]
    open_days = list(dict.fromkeys(open_days))
    for start in range(0, len(open_days), days_together):
        days = open_days[start:start + days_together]
        d = TransitData(spark, tables_dir, days=days)
        dates = d.planned.groupBy(F.col("otp_user_trip_id").alias("trip_id"), "otp_itinerary_id").agg(
            F.min("otp_date").alias("otp_date"))
        trips = d.cut(d.inferred.join(dates, ["trip_id", "otp_itinerary_id"]))
        legs = d.cut(inf.inferred_trip_legs(d.feasible, trips.drop("otp_date")))
        for day in days:
            own = F.col("otp_date").eqNullSafe(F.lit(day).cast("date"))
            store.write_day(day, {"planned_legs": d.planned.where(own), "inferred_trips": trips.where(own),
                                  "inferred_trip_legs": legs.where(own)})

    def counted(name: str) -> DataFrame:
        return store.read(name).groupBy("otp_date").agg(F.count("*").alias("n")).withColumn("table", F.lit(name))

    names = {"planned_legs": "n_planned_legs", "inferred_trips": "n_inferred_trips", "inferred_trip_legs": "n_inferred_legs"}
    if not store.finished():
        return spark.createDataFrame([], "otp_date date, n_planned_legs long, n_inferred_trips long, n_inferred_legs long")
    counts = counted("planned_legs").union(counted("inferred_trips")).union(counted("inferred_trip_legs"))
    return counts.groupBy("otp_date").agg(*[
        F.coalesce(F.sum(F.when(F.col("table") == name, F.col("n"))), F.lit(0)).alias(column) for name, column in names.items()])


def summarize_days(spark: SparkSession, tables_dir: str, store: DayStore, redo: Collection[date] = ()) -> None:
    """Store one small sketch per day of that day's ride and transfer minutes; finished days stay unless in ``redo``."""
    d = TransitData(spark, tables_dir)
    dates = d.planned.groupBy(*inf.ITIN_KEY).agg(F.min("otp_date").alias("day"))
    rides = d.feasible.where("otp_mode = 'BUS'").select(
        *inf.ITIN_KEY, F.lit("ride_mins").alias("metric"), minutes_between("bt_start_time", "bt_end_time").alias("value"))
    transfers = d.plausible.select(
        *inf.ITIN_KEY, F.lit("transfer_mins").alias("metric"), (F.col("gap_seconds") / 60).alias("value"))
    values = rides.union(transfers).join(dates, inf.ITIN_KEY).where("value IS NOT NULL AND day IS NOT NULL")
    summaries = d.cut(values.groupBy("metric", "day").agg(
        F.count("*").alias("n_values"), F.kll_sketch_agg_double("value", F.lit(SKETCH_WIDTH)).alias("sketch")))
    done = set(store.finished()) - set(redo)
    for day in _days(summaries, "day") + [day for day in redo]:
        if day not in done:
            store.write_day(day, {"summaries": summaries.where(F.col("day") == F.lit(day))})
            done.add(day)


def period_quantiles(summaries: DataFrame) -> DataFrame:
    """Quantiles of every period between two summarised days, from merged daily sketches.

    ``summaries`` has one row per ``metric`` and ``day`` with ``n_values`` and ``sketch``.
    """
    ends = summaries.select("metric", "day")
    periods = ends.withColumnRenamed("day", "first_day").join(ends.withColumnRenamed("day", "last_day"), "metric").where(
        "first_day <= last_day")
    merged = periods.join(summaries, "metric").where("day BETWEEN first_day AND last_day").groupBy(
        "metric", "first_day", "last_day").agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_WIDTH)).alias("sketch"))
    return merged.select("metric", "first_day", "last_day", "n_values", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def transfer_quantiles_by_period(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 redo: Collection[date] = ()) -> DataFrame:
    """Typical ride and transfer minutes of any range of days, answered from the stored daily summaries."""
    store = DayStore(spark, out_dir or run_folder(spark, "daily_summaries"))
    summarize_days(spark, tables_dir, store, redo)
    if not store.finished():
        return spark.createDataFrame([], "metric string, first_day date, last_day date, n_values long, "
                                         "p25 double, p50 double, p75 double, p90 double")
    return period_quantiles(store.read("summaries"))
