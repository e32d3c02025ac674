"""Bus-to-bus transfer times and the share of transfers over a time window.

A transfer is measured from one bus boarding to the next bus boarding of
the same itinerary (so it includes the first ride, not only the wait).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busweave.functions.times import minutes_between, seconds_between

ITIN_KEY = ["otp_user_trip_id", "otp_itinerary_id"]
TRANSFER_COLUMNS = ["otp_user_trip_id", "otp_itinerary_id", "otp_leg_id", "first_boarding",
                    "second_boarding", "gap_seconds"]


def transfer_times(legs: DataFrame) -> DataFrame:
    """One row per consecutive pair of bus legs of an itinerary, keyed by the first leg."""
    bus = legs.filter(F.col("otp_mode") == "BUS").select(*ITIN_KEY, "otp_leg_id", "bt_start_time")
    w = Window.partitionBy(*ITIN_KEY).orderBy("otp_leg_id")
    pairs = bus.withColumns({"second_boarding": F.lead("bt_start_time").over(w),
                             "__next_leg": F.lead("otp_leg_id").over(w)})
    return pairs.filter(F.col("__next_leg").isNotNull()).select(
        *ITIN_KEY, "otp_leg_id",
        F.col("bt_start_time").alias("first_boarding"),
        "second_boarding",
        seconds_between("bt_start_time", "second_boarding").cast("long").alias("gap_seconds"))


def plausible_transfers(transfers: DataFrame, minimum_s: int = 605) -> DataFrame:
    """Transfers with a gap strictly over ``minimum_s`` seconds (10 min 5 s by default)."""
    return transfers.filter(F.col("gap_seconds") > F.lit(minimum_s))


def _share(limit_minutes: float) -> list[Column]:
    over = F.col("gap_seconds") > F.lit(limit_minutes * 60)
    n_over = F.count_if(over)
    n_within = F.count_if(~over | F.col("gap_seconds").isNull())
    pct = F.round(F.try_divide(100.0 * n_over, n_over + n_within), 2)
    return [n_over.alias("n_over"), n_within.alias("n_within"), pct.alias("pct_over")]


def transfer_window_share(transfers: DataFrame, limit_minutes: float = 70) -> DataFrame:
    """One row: transfers over and within the window, and the percentage over."""
    return transfers.agg(*_share(limit_minutes))


def late_transfers_by_hour(transfers: DataFrame, limit_minutes: float = 70) -> DataFrame:
    """The window share per hour of day of the first boarding."""
    return (transfers.groupBy(F.hour("first_boarding").cast("int").alias("hour"))
            .agg(*_share(limit_minutes)))


def daily_transfer_share(transfers: DataFrame, planned: DataFrame,
                         limit_minutes: float = 70) -> DataFrame:
    """The window share per service day (the planned day of each itinerary)."""
    days = planned.groupBy(*ITIN_KEY).agg(F.min("otp_date").alias("otp_date"))
    j = transfers.join(days, ITIN_KEY, "inner")
    return (j.groupBy("otp_date").agg(*_share(limit_minutes))
            .select("otp_date", (F.weekday("otp_date") + 1).cast("int").alias("weekday"),
                    "n_over", "n_within", "pct_over"))


def extreme_transfers(transfers: DataFrame, limit_minutes: float = 100) -> DataFrame:
    """Itineraries with some gap over the limit, their largest gap and how many exceed it."""
    long_gap = F.col("gap_seconds") > F.lit(limit_minutes * 60)
    agg = transfers.groupBy(*ITIN_KEY).agg(
        F.max("gap_seconds").alias("max_gap_seconds"), F.count_if(long_gap).alias("n_long"))
    return agg.filter(F.col("n_long") > 0)


def transfer_report(transfers: DataFrame, minimum_s: int = 605,
                    limit_minutes: float = 70) -> DataFrame:
    """The headline row: plausible transfers, how many exceed the window, and the share."""
    kept = plausible_transfers(transfers, minimum_s)
    over = F.col("gap_seconds") > F.lit(limit_minutes * 60)
    n = F.count(F.lit(1))
    return kept.agg(
        n.alias("n_transfers"), F.count_if(over).alias("n_over"),
        F.count_if(~over).alias("n_within"),
        F.round(F.try_divide(100.0 * F.count_if(over), n), 2).alias("pct_over"))


def connections(planned: DataFrame, rides: DataFrame, candidates: DataFrame) -> DataFrame:
    """Planned changes between two buses, by what happened: one row per pair of neighbouring bus legs.

    ``rides`` holds the observed ride of each planned leg, ``candidates`` all that could have been taken.  The rider
    is ready for the second bus when the first has arrived and all walks in between are done.  A bus that
    left before is missed, and the next one is the first candidate that leaves later.
    Columns: ``from_route``, ``to_route``, ``missed``, ``extra_wait_mins`` (null unless missed with a next bus).
    """
    in_order = Window.partitionBy(*ITIN_KEY).orderBy("otp_leg_id")
    bus = F.col("otp_mode") == "BUS"
    # Every walk counts to the bus leg before it.
    stages = planned.withColumn("stage", F.count_if(bus).over(in_order)).where("stage > 0").groupBy(*ITIN_KEY, "stage").agg(
        F.max(F.when(bus, F.col("otp_leg_id"))).alias("leg"), F.max(F.when(bus, F.col("otp_route"))).alias("from_route"),
        F.coalesce(F.sum(F.when(F.col("otp_mode") == "WALK", F.col("otp_duration_mins"))), F.lit(0.0)).alias("walk_mins"))
    by_stage = Window.partitionBy(*ITIN_KEY).orderBy("stage")
    pairs = stages.withColumns({"next_leg": F.lead("leg").over(by_stage), "to_route": F.lead("from_route").over(by_stage)})
    first = rides.select(*ITIN_KEY, F.col("otp_leg_id").alias("leg"), F.col("bt_end_time").alias("arrived"))
    second = rides.select(*ITIN_KEY, F.col("otp_leg_id").alias("next_leg"), F.col("bt_start_time").alias("left"))
    walk = F.round(F.col("walk_mins") * 60_000_000).cast("long")
    met = (pairs.join(first, [*ITIN_KEY, "leg"]).join(second, [*ITIN_KEY, "next_leg"])
           .withColumn("ready", F.timestamp_add("MICROSECOND", walk, F.col("arrived")))
           .withColumn("missed", F.col("left") < F.col("ready")))
    options = candidates.select(*ITIN_KEY, F.col("otp_leg_id").alias("next_leg"), F.col("bt_start_time").alias("option"))
    later = (met.where("missed").join(options, [*ITIN_KEY, "next_leg"]).where("option >= ready")
             .groupBy(*ITIN_KEY, "next_leg").agg(F.min("option").alias("next_bus")))
    return met.join(later, [*ITIN_KEY, "next_leg"], "left").select(
        "from_route", "to_route", "missed", minutes_between("left", "next_bus").alias("extra_wait_mins"))


def missed_connections(changes: DataFrame) -> DataFrame:
    """Per pair of routes: changes, missed ones, those without a later bus, and the mean extra wait."""
    return changes.groupBy("from_route", "to_route").agg(
        F.count("*").alias("n_connections"), F.count_if("missed").alias("n_missed"),
        F.count_if(F.col("missed") & F.col("extra_wait_mins").isNull()).alias("n_stranded"),
        F.avg("extra_wait_mins").alias("mean_extra_wait_mins"))


def explain_transfers(transfers: DataFrame, legs: DataFrame, passages: DataFrame,
                      limit_minutes: float = 70) -> DataFrame:
    """What each transfer's time went into, and how its second bus and that bus's route were running.

    The gap between the two boardings splits into the first ride, the walks and the remaining wait.
    ``n_buses`` counts the buses that passed a stop on the second route within the clock hour of the first
    boarding.  ``pause_mins`` is how long the second bus had been silent before the first passage of its trip.
    """
    in_order = Window.partitionBy(*ITIN_KEY).orderBy("otp_leg_id")
    taken = F.timestamp_diff("MICROSECOND", F.col("bt_start_time"), F.col("bt_end_time"))
    walked = F.coalesce(F.sum(F.when(F.col("otp_mode") == "WALK", taken)).over(in_order), F.lit(0))
    bus = legs.withColumns({"ride": taken, "walked": walked}).where("otp_mode = 'BUS'")
    following = F.struct("otp_date", "otp_route", "bt_bus_code", "bt_trip_num", "walked")
    pairs = bus.withColumn("next", F.lead(following).over(in_order)).select(
        *ITIN_KEY, "otp_leg_id", "ride", (F.col("next.walked") - F.col("walked")).alias("walk"),
        F.col("next.otp_date").alias("service_date"), F.col("next.otp_route").alias("route"),
        F.col("next.bt_bus_code").alias("busCode"), F.col("next.bt_trip_num").alias("tripNum"))

    def clock_hour(time: str) -> Column:
        return F.date_trunc("HOUR", time).alias("hour")

    running = passages.groupBy("service_date", "route", clock_hour("gps_datetime")).agg(
        F.countDistinct("busCode").alias("n_buses"))
    moment = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("gps_datetime"))
    earlier = Window.partitionBy("service_date", "busCode").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    trips = (passages.where("busCode IS NOT NULL").select("service_date", "busCode", "tripNum", moment.alias("moment"))
             .withColumn("before", F.max("moment").over(earlier)).groupBy("service_date", "busCode", "tripNum")
             .agg(F.min(F.struct("moment", "before")).alias("first")))
    found = (transfers.join(pairs, [*ITIN_KEY, "otp_leg_id"]).withColumn("hour", clock_hour("first_boarding"))
             .join(running, ["service_date", "route", "hour"], "left")
             .join(trips, ["service_date", "busCode", "tripNum"], "left"))
    minute = F.lit(60_000_000.0)
    return found.select(
        *ITIN_KEY, "otp_leg_id", (F.col("gap_seconds") > limit_minutes * 60).alias("late"),
        (F.col("ride") / minute).alias("ride_mins"), (F.col("walk") / minute).alias("walk_mins"),
        ((F.col("gap_seconds") * 1_000_000 - F.col("ride") - F.col("walk")) / minute).alias("wait_mins"),
        F.coalesce("n_buses", F.lit(0)).cast("long").alias("n_buses"),
        ((F.col("first.moment") - F.col("first.before")) / minute).alias("pause_mins"))
