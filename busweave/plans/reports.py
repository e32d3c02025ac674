"""Transfer-time reports and duration statistics over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busweave.functions.codes import normalize_route
from busweave.functions.times import minutes_between
from busweave.operators import inference as inf
from busweave.operators import stats
from busweave.operators import transfers as tr
from busweave.plans.context import TransitData
from busweave.functions.times import epoch_millis_to_date
from busweave.sources import planner

DESCRIBED_METRICS = ["ride_mins", "transfer_mins", "start_diff", "origin_dist",
                     "obs_duration_mins"]


def transfer_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boarding-to-boarding time of consecutive buses of each feasible itinerary."""
    return TransitData(spark, tables_dir).transfers


def plausible_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers with a gap over 10 minutes 5 seconds."""
    return TransitData(spark, tables_dir).plausible


def transfer_window_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plausible transfers over and within 70 minutes, and the share over."""
    return tr.transfer_window_share(TransitData(spark, tables_dir).plausible)


def extreme_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itineraries with a transfer gap over 100 minutes."""
    return tr.extreme_transfers(TransitData(spark, tables_dir).transfers)


def late_transfers_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 70-minute share by hour of day of the first boarding."""
    return tr.late_transfers_by_hour(TransitData(spark, tables_dir).plausible)


def daily_transfer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 70-minute share per planned service day."""
    d = TransitData(spark, tables_dir)
    return tr.daily_transfer_share(d.plausible, d.planned)


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often planned changes between two routes failed because the first bus came too late."""
    d = TransitData(spark, tables_dir)
    return tr.missed_connections(tr.connections(d.planned, inf.nearest_leg_match(d.candidates), d.candidates))


def explain_late_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride, walk and wait of each plausible transfer, and how the second bus and its route were running."""
    d = TransitData(spark, tables_dir)
    return tr.explain_transfers(d.plausible, d.feasible, d.passages)


def transfer_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline: plausible transfers, how many exceed 70 minutes, and the share."""
    return tr.transfer_report(TransitData(spark, tables_dir).transfers)


def write_transfer_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the transfer rows and the summary row; returns the summary."""
    d = TransitData(spark, tables_dir)
    d.transfers.write.mode("overwrite").parquet(f"{out_dir}/transfers")
    written = spark.read.parquet(f"{out_dir}/transfers")
    summary = tr.transfer_report(written)
    summary.write.mode("overwrite").parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


def describe_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of rides, transfers and validation metrics."""
    d = TransitData(spark, tables_dir)
    values = d.ride_values().unionByName(d.transfer_values()).unionByName(d.validation_values())
    return stats.describe(values, DESCRIBED_METRICS)


def _ride_and_transfer(d: TransitData) -> DataFrame:
    return d.ride_values().unionByName(d.transfer_values(whole_minutes=True))


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width bins of ride minutes and whole transfer minutes."""
    return stats.histogram(_ride_and_transfer(TransitData(spark, tables_dir)))


def duration_boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of ride and transfer minutes."""
    return stats.boxplot_stats(_ride_and_transfer(TransitData(spark, tables_dir)))


def duration_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of ride and transfer minutes on a 1,000-point grid."""
    return stats.kernel_density(_ride_and_transfer(TransitData(spark, tables_dir)))


def approx_transfer_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch quartiles and 90th percentile of plausible transfer minutes."""
    d = TransitData(spark, tables_dir)
    return stats.approx_quantiles(d.transfer_values(), [0.25, 0.5, 0.75, 0.9])


def approx_ride_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch median and 90th percentile of ride minutes per route, with exact counts."""
    d = TransitData(spark, tables_dir)
    rides = d.feasible.filter(F.col("otp_mode") == "BUS").select(
        "otp_route", minutes_between("bt_start_time", "bt_end_time").alias("v"))
    pct = F.percentile_approx("v", [0.5, 0.9], 10_000)
    return rides.groupBy("otp_route").agg(F.count(F.lit(1)).alias("n_rides"), pct.alias("p")) \
        .select("otp_route", "n_rides", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))


def approx_distinct_riders(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct cards per day and route from mergeable HLL sketches.

    Sketches combine map-side, so a busy route never funnels its cards
    into one task; per-day sketches can be unioned for longer periods.
    """
    b = TransitData(spark, tables_dir).boardings
    g = b.select(F.to_date("o_boarding_datetime").alias("date"),
                 normalize_route("o_route").alias("route"), "cardNum")
    return (g.groupBy("date", "route").agg(F.hll_sketch_agg("cardNum", lg_k).alias("s"))
            .select("date", "route", F.hll_sketch_estimate("s").cast("double")
                    .alias("riders_estimate")))


def match_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taps with a plan, taps matched to a first bus leg, and inferred trips.

    The three id sets are tagged by stage and counted in one aggregation.
    """
    d = TransitData(spark, tables_dir)
    plan_ids = d.planned.select(F.col("otp_user_trip_id").alias("id"))
    planned = (d.vehicle_taps.select(F.col("o_boarding_id").alias("id"))
               .join(plan_ids, "id", "left_semi").withColumn("stage", F.lit("planned")))
    matched = (inf.match_boardings(inf.first_bus_legs(d.planned), d.vehicle_taps)
               .select(F.col("otp_user_trip_id").alias("id"), F.lit("matched").alias("stage")))
    inferred = d.inferred.select(F.col("trip_id").alias("id"), F.lit("inferred").alias("stage"))
    ids = planned.unionByName(matched).unionByName(inferred).distinct()
    names = ["planned", "matched", "inferred"]
    counts = ids.agg(*[F.count_if(F.col("stage") == n).alias(n) for n in names])
    rows = counts.select(F.col("planned").alias("__base"), F.explode(F.array(*[
        F.struct(F.lit(n).alias("stage"), F.col(n).alias("n")) for n in names])).alias("r"))
    return rows.select("r.stage", "r.n",
                       F.round(F.try_divide(100.0 * F.col("r.n"), F.col("__base")), 2).alias("pct"))


def travel_time_bands(spark: SparkSession, tables_dir: str,
                      cutoffs: tuple[float, float, float] = (30, 60, 70)) -> DataFrame:
    """Best planned time per origin-destination stop pair, banded at 30, 60 and 70 minutes."""
    d = TransitData(spark, tables_dir)
    itin = (d.planned.groupBy("otp_user_trip_id", "otp_itinerary_id")
            .agg(F.min("otp_start_time").alias("s"), F.max("otp_end_time").alias("e"))
            .select("otp_user_trip_id", minutes_between("s", "e").alias("mins")))
    per_request = itin.groupBy("otp_user_trip_id").agg(F.min("mins").alias("mins"))
    taps = d.taps.select("o_boarding_id", "o_stopPointId", "next_o_boarding_id")
    dest = d.taps.select(F.col("o_boarding_id").alias("next_o_boarding_id"),
                         F.col("o_stopPointId").alias("dest_stop_id"))
    od = (taps.join(dest, "next_o_boarding_id", "inner")
          .select(F.col("o_boarding_id").alias("otp_user_trip_id"),
                  F.col("o_stopPointId").alias("origin_stop_id"), "dest_stop_id"))
    j = per_request.join(od, "otp_user_trip_id", "inner").filter(
        F.col("origin_stop_id").isNotNull() & F.col("dest_stop_id").isNotNull())
    best = j.groupBy("origin_stop_id", "dest_stop_id").agg(F.min("mins").alias("best_mins"))
    a, b, c = cutoffs
    m = F.col("best_mins")
    band = (F.when(m <= a, F.lit(f"0-{a:g}")).when(m <= b, F.lit(f"{a:g}-{b:g}"))
            .when(m <= c, F.lit(f"{b:g}-{c:g}")).otherwise(F.lit(f"{c:g}+")))
    return best.withColumn("band", band)


def daily_input_audit(spark: SparkSession, tables_dir: str, first: str = "2019-04-01",
                      last: str = "2019-04-14") -> DataFrame:
    """Per expected day: taps, requests, passages, planner-date mismatches and an empty flag."""
    d = TransitData(spark, tables_dir)
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("service_date"))
    tap_days = (d.boardings.select("o_boarding_id",
                                   F.to_date("o_boarding_datetime").alias("service_date"))
                .distinct())
    n_taps = tap_days.groupBy("service_date").agg(F.count(F.lit(1)).alias("n_taps"))
    n_req = (d.responses.select("request_id", F.to_date("requested_at").alias("service_date"))
             .distinct().groupBy("service_date").agg(F.count(F.lit(1)).alias("n_requests")))
    p = d.table("passages").select(F.try_to_date(
        F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
        .alias("service_date"))
    n_pass = p.groupBy("service_date").agg(F.count(F.lit(1)).alias("n_passages"))
    plans = (planner.parse_bodies(d.responses).filter(F.col("status") == "ok")
             .select(F.col("request_id").alias("o_boarding_id"),
                     epoch_millis_to_date(F.col("parsed.plan.date")).alias("plan_day")))
    mism = (tap_days.join(plans, "o_boarding_id", "inner")
            .filter(F.col("plan_day").isNull() | (F.col("plan_day") != F.col("service_date")))
            .select("service_date", "o_boarding_id").distinct()
            .groupBy("service_date").agg(F.count(F.lit(1)).alias("n_date_mismatch")))
    out = (days.join(n_taps, "service_date", "left").join(n_req, "service_date", "left")
           .join(n_pass, "service_date", "left").join(mism, "service_date", "left"))
    counts = ["n_taps", "n_requests", "n_passages", "n_date_mismatch"]
    out = out.select("service_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                       for c in counts])
    return out.withColumn("empty", (F.col("n_taps") == 0) | (F.col("n_requests") == 0)
                          | (F.col("n_passages") == 0))


# ---------------------------------------------------------------- reference SQL
# DuckDB statement stating what daily_input_audit returns (input tables are views).

DAILY_INPUT_AUDIT_SQL = r"""
WITH days AS (SELECT CAST(d AS DATE) AS service_date
              FROM generate_series(DATE '2019-04-01', DATE '2019-04-14', INTERVAL 1 DAY) g(d)),
tap_days AS (SELECT DISTINCT o_boarding_id, CAST(o_boarding_datetime AS DATE) AS service_date
             FROM boardings),
taps AS (SELECT service_date, count(*) AS n FROM tap_days GROUP BY ALL),
req AS (SELECT service_date, count(*) AS n FROM (
          SELECT DISTINCT request_id, CAST(requested_at AS DATE) AS service_date FROM plan_responses)
        GROUP BY ALL),
pas AS (SELECT TRY_CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS service_date,
               count(*) AS n FROM passages GROUP BY ALL),
plans AS (SELECT request_id,
                 CAST(make_timestamp(CAST(floor(TRY_CAST(json_extract(body, '$.plan.date') AS BIGINT)
                      / 86400000.0) * 86400000000 AS BIGINT)) AS DATE) AS plan_day
          FROM plan_responses
          WHERE json_valid(body) AND json_type(json_extract(body, '$.plan')) = 'OBJECT'),
mism AS (SELECT service_date, count(*) AS n FROM (
           SELECT DISTINCT t.service_date, t.o_boarding_id FROM tap_days t
           JOIN plans p ON p.request_id = t.o_boarding_id
           WHERE p.plan_day IS NULL OR p.plan_day <> t.service_date) GROUP BY ALL)
SELECT d.service_date, coalesce(taps.n, 0) AS n_taps, coalesce(req.n, 0) AS n_requests,
       coalesce(pas.n, 0) AS n_passages, coalesce(mism.n, 0) AS n_date_mismatch,
       (coalesce(taps.n, 0) = 0 OR coalesce(req.n, 0) = 0 OR coalesce(pas.n, 0) = 0) AS empty
FROM days d LEFT JOIN taps USING (service_date) LEFT JOIN req USING (service_date)
LEFT JOIN pas USING (service_date) LEFT JOIN mism USING (service_date)
"""
