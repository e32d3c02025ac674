"""Feed readers and writers: usability rules, ids, write-then-read round trips, reruns."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from busweave.plans import feeds
from busweave.sources import gps, passages, planner
from busweave.sources.tables import read_table


def test_gps_ids_are_dense_per_city_day(spark, odd):
    p = feeds.normalize_gps_feeds(spark, odd)
    bad = (p.groupBy("city", "service_date")
           .agg(F.count(F.lit(1)).alias("n"), F.min("gps_id").alias("lo"),
                F.max("gps_id").alias("hi"), F.count_distinct("gps_id").alias("d"))
           .filter("lo != 1 or hi != n or d != n"))
    assert bad.count() == 0


def test_usable_and_quarantined_rows_partition_the_feed(spark, odd):
    raws = feeds.raw_gps(spark, odd)
    for city, raw in raws.items():
        lay = gps.LAYOUTS[city]
        assert (gps.usable_pings(raw, lay).count() + gps.quarantined_rows(raw, lay).count()
                == raw.count())
    reasons = {r.reason for r in gps.quarantine(raws).select("reason").distinct().collect()}
    assert reasons <= {"empty_coordinate", "bad_coordinate", "bad_time", "bad_file_name"}


def test_curitiba_files_are_a_day_late(spark):
    raw = spark.createDataFrame([("AA1", "-25.4", "-49.2", "2019-04-01 23:59:00", "022",
                                  "2019_04_02_veiculos.csv")],
                                "bus_code string, lat string, lon string, timestamp string, "
                                "route string, source_file string")
    row = gps.usable_pings(raw, gps.CURITIBA).first()
    assert str(row.service_date) == "2019-04-01"


def test_csv_feed_round_trip(spark):
    # Invented rows in the Recife layout, written as a day's CSV file and read back.
    folder = tempfile.mkdtemp(prefix="busweave-csv-")
    path = os.path.join(folder, "gps_recife_2019-04-03.csv")
    with open(path, "w") as fh:
        fh.write("Unidad,Instante,Estado,Comunica,CoordX,CoordY,Linea,Ruta,Posicion,Viaje,Velocidad\n")
        fh.write("100,2019-04-03 07:00:00,1,1,-8.01,-34.88,022,1,1,1,20\n")
        fh.write("100,2019-04-03 07:01:00,1,1,,-34.88,022,1,1,1,20\n")
    raw = gps.read_gps_feed(spark, folder, gps.RECIFE, fmt="csv")
    rows = gps.usable_pings(raw, gps.RECIFE).collect()
    assert len(rows) == 1 and str(rows[0].service_date) == "2019-04-03"
    assert rows[0].latitude == -8.01


def test_pings_by_day_rerun_only_unfinished(spark, sf0001):
    out = tempfile.mkdtemp(prefix="busweave-pings-")
    raws = feeds.raw_gps(spark, sf0001)
    written = gps.write_pings_by_day(raws, f"{out}/pings", f"{out}/quarantine")
    first = spark.read.parquet(f"{out}/pings").count()
    again = gps.write_pings_by_day(raws, f"{out}/pings", f"{out}/quarantine",
                                   finished=set(written[1:]))
    assert again == written[:1]
    assert spark.read.parquet(f"{out}/pings").count() == first == gps.normalize_feeds(raws).count()


def test_stop_event_csv_round_trip(spark, odd):
    out = tempfile.mkdtemp(prefix="busweave-passages-")
    rows = feeds.export_stop_events_by_day(spark, odd, f"{out}/events")
    back = spark.read.option("header", True).csv(f"{out}/events")
    assert back.count() == rows.count()
    assert back.filter(F.col("gps_datetime") == "-").count() == rows.filter(
        F.col("gps_datetime").isNull()).count()
    days = [d for d in os.listdir(f"{out}/events") if d.startswith("service_date=")]
    assert len(days) == rows.select("service_date").distinct().count()


def test_planner_skips_are_counted(spark, odd):
    responses = read_table(spark, odd, "plan_responses")
    chosen = planner.latest_responses(responses).count()
    parsed = planner.parse_bodies(planner.latest_responses(responses))
    ok = parsed.filter("status = 'ok'").count()
    skipped = sum(r.n for r in planner.skipped_responses(responses).collect())
    assert ok + skipped == chosen


def test_untimed_passages_are_dropped(spark, odd):
    raw = read_table(spark, odd, "passages")
    clean = passages.clean_passages(raw)
    assert clean.filter(F.col("gps_datetime").isNull()).count() == 0
    assert clean.count() == clean.distinct().count()


def test_rewriting_one_day_replaces_only_that_day(spark, odd):
    out = tempfile.mkdtemp(prefix="busweave-days-")
    rows = feeds.export_stop_events_by_day(spark, odd, f"{out}/events")
    days = sorted(r.service_date for r in rows.select("service_date").distinct().collect())
    one = rows.filter(F.col("service_date") == days[0]).limit(3)
    passages.write_passages_by_day(one, f"{out}/events")
    back = spark.read.option("header", True).csv(f"{out}/events")
    per_day = {str(r.service_date): r["count"] for r in back.groupBy("service_date").count().collect()}
    want = {str(r.service_date): r["count"] for r in rows.groupBy("service_date").count().collect()}
    want[str(days[0])] = 3
    assert per_day == want


def test_inferred_trips_rerun_is_stable(spark, sf001):
    from busweave.plans import inference
    out = tempfile.mkdtemp(prefix="busweave-inferred-")
    inference.write_inferred_trips(spark, sf001, out)
    first = spark.read.parquet(f"{out}/inferred_trips").count()
    inference.write_inferred_trips(spark, sf001, out)
    trips = spark.read.parquet(f"{out}/inferred_trips")
    legs = spark.read.parquet(f"{out}/inferred_trip_legs")
    assert trips.count() == first == inference.select_inferred_trips(spark, sf001).count()
    assert legs.select("otp_user_trip_id", "otp_itinerary_id").distinct().count() == first


def test_csv_readers_round_trip(spark, odd):
    from busweave.sources import csv_tables as ct
    readers = {"shape_points": ct.read_shapes, "shape_stops": ct.read_shape_stops,
               "stops": ct.read_stops, "feeds": ct.read_feeds, "boardings": ct.read_boardings}
    from tests.conftest import assert_same_rows
    for name, reader in readers.items():
        table = read_table(spark, odd, name)
        folder = tempfile.mkdtemp(prefix=f"busweave-{name}-")
        (table.write.mode("overwrite").option("header", True).option("nullValue", "-")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(f"{folder}/t"))
        back = reader(spark, f"{folder}/t")
        assert back.schema.names == table.schema.names
        assert_same_rows(back.collect(), table.select(*back.schema.names).collect(), name)


def test_request_urls_for_od_requests(spark, sf0001):
    rows = feeds.od_request_urls(spark, sf0001).limit(5).collect()
    assert rows and all(r.url.startswith("routers/") and "numItineraries=100" in r.url for r in rows)
