"""Streaming jobs end with the same tables as their batch counterparts, and restart cleanly."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from busweave.plans import feeds, streams
from busweave.sources import gps
from busweave.streaming import feeds as sf
from tests.conftest import assert_same_rows


def test_stream_ingest_equals_batch(spark, odd):
    got = streams.stream_ingest_pings(spark, odd).collect()
    want = feeds.normalize_gps_feeds(spark, odd).select(*gps.PING_COLUMNS).collect()
    assert_same_rows(got, want, "stream_ingest_pings")


def test_stream_plan_legs_equal_batch(spark, odd):
    got = streams.stream_plan_legs(spark, odd).collect()
    assert_same_rows(got, feeds.ingest_plan_responses(spark, odd).collect(), "stream_plan_legs")


def test_live_positions_equal_batch(spark, odd):
    pings = feeds.normalize_gps_feeds(spark, odd)
    last = F.max(F.struct("timestamp", "latitude", "longitude", "line_code")).alias("l")
    want = pings.groupBy("city", "service_date", "bus_code").agg(last, F.count(F.lit(1)).alias("n")) \
        .select("city", "service_date", "bus_code", "l.*", "n").collect()
    assert_same_rows(streams.live_vehicle_positions(spark, odd).collect(), want, "live")


def test_route_activity_equals_batch(spark, odd):
    p = feeds.normalize_gps_feeds(spark, odd).withColumn(
        "window_start", F.window("timestamp", "10 minutes").start)
    want = p.groupBy("city", "line_code", "window_start").agg(
        F.count_distinct("bus_code", "timestamp", "latitude", "longitude").alias("n_pings"),
        F.count_distinct("bus_code").alias("n_buses")).collect()
    assert_same_rows(streams.stream_route_activity(spark, odd).collect(), want, "activity")


def test_taps_per_stop_hour_equal_batch(spark, odd):
    b = spark.read.parquet(f"{odd}/boardings.parquet").withColumn(
        "hour_start", F.date_trunc("hour", "o_boarding_datetime").cast("timestamp_ntz"))
    term = F.col("o_busCode").rlike("^[0-9]+$")
    want = b.groupBy("o_stopPointId", "hour_start").agg(
        F.count_distinct("o_boarding_id").alias("n_taps"), F.count_distinct("cardNum").alias("n_cards"),
        F.count_distinct(F.when(term, F.col("o_boarding_id"))).alias("n_terminal")).collect()
    assert_same_rows(streams.stream_taps_per_stop_hour(spark, odd).collect(), want, "taps")


def test_dedup_restart_emits_each_id_once(spark, odd):
    run = tempfile.mkdtemp(prefix="busweave-dedup-")
    path = f"{odd}/gps_cg.parquet"
    for _ in range(2):
        sf.start_ping_dedup(spark, path, f"{run}/out", f"{run}/ck").awaitTermination()
    out = spark.read.parquet(f"{run}/out")
    ids = spark.read.parquet(path).select("_id").distinct().count()
    assert out.count() == ids == out.select("_id").distinct().count()


def test_ping_ingest_restart_writes_nothing_twice(spark, odd):
    run = tempfile.mkdtemp(prefix="busweave-ingest-")
    paths = {c: f"{odd}/{n}.parquet" for c, n in feeds.GPS_TABLES.items()}
    for _ in range(2):
        for q in sf.start_ping_ingest(spark, paths, f"{run}/pings", f"{run}/quarantine", f"{run}/ck"):
            q.awaitTermination()
    assert spark.read.parquet(f"{run}/pings").count() == feeds.normalize_gps_feeds(spark, odd).count()
    assert spark.read.parquet(f"{run}/quarantine").count() == feeds.gps_quarantine(spark, odd).count()


def test_plan_legs_restart_keeps_one_version_per_request(spark, odd):
    run = tempfile.mkdtemp(prefix="busweave-legs-")
    path = f"{odd}/plan_responses.parquet"
    schema = spark.read.parquet(path).schema
    for _ in range(2):
        sf.start_plan_legs(spark, path, schema, f"{run}/log", f"{run}/ck").awaitTermination()
    legs = sf.plan_legs(spark.read.parquet(f"{run}/log"))
    assert_same_rows(legs.collect(), feeds.ingest_plan_responses(spark, odd).collect(), "legs")


def test_rows_that_arrive_days_late_count_in_their_own_window(spark):
    run = tempfile.mkdtemp(prefix="busweave-late-")
    columns = ("city string, line_code string, bus_code string, timestamp timestamp_ntz, "
               "latitude double, longitude double")
    ping = ("cg", "022", "B1", dt.datetime(2019, 4, 1, 8, 3), -7.2, -35.9)
    deliveries = [
        [ping],
        [("cg", "022", "B1", dt.datetime(2019, 4, 9, 8, 0), -7.2, -35.9)],
        [ping, ("cg", "022", "B2", dt.datetime(2019, 4, 1, 8, 9, 59), -7.2, -35.9)],  # eight days late, one repeated
    ]
    for rows in deliveries:
        df = spark.createDataFrame(rows, columns)
        df.coalesce(1).write.mode("append").parquet(f"{run}/in")
        stream = sf.read_stream(spark, f"{run}/in", df.schema)
        sf.start_route_activity(stream, f"{run}/log", f"{run}/ck").awaitTermination()
    log = spark.read.parquet(f"{run}/log")
    assert log.select("batch_id").distinct().count() == 3
    assert sorted(map(tuple, sf.route_activity(log).collect())) == [
        ("cg", "022", dt.datetime(2019, 4, 1, 8, 0), 2, 2), ("cg", "022", dt.datetime(2019, 4, 9, 8, 0), 1, 1)]
