"""Headways between buses, feed periods, and rules for untimed vertices, leading walks and one-way shapes."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from busweave.operators import inference as inf
from busweave.operators import matching as mt
from busweave.plans import headways
from busweave.sources import network

DAY, EIGHT = date(2019, 4, 1), datetime(2019, 4, 1, 8)


def _passages(spark, tmp_path, rows):
    """Rows are (minute and second, bus, planned headway) at one stop of one route."""
    columns = ("route tripNum shapeId routeFrequency shapeSequence busCode gpsPointId stopPointId gps_datetime problem "
               "source_file").split()
    data = [("22.0", "1", "S", planned, "1", bus, "-", "7", f"01-04-2019 08:{time}", "BETWEEN", "bus_trips_2019-04-01.csv")
            for time, bus, planned in rows]
    spark.createDataFrame(data, ", ".join(f"{c} string" for c in columns)).write.parquet(f"{tmp_path}/busy_passages.parquet")
    return str(tmp_path)


def test_headways_against_plan(spark, tmp_path):
    folder = _passages(spark, tmp_path, [("00:00", "A", "10"), ("06:00", "B", "10"), ("20:00", "A", "10"), ("20:00", "A", "12")])
    row = headways.route_headway_adherence(spark, folder).collect()
    assert [tuple(r) for r in row] == [(DAY, "022", 7, 2, 10.0, 10.0, 4.0)]


def test_bunching_is_strictly_below_the_fraction(spark, tmp_path):
    folder = _passages(spark, tmp_path, [("00:00", "A", "10"), ("02:29", "B", "10"), ("04:59", "C", "10"), ("05:00", "C", "10"),
                                         ("05:10", "D", "-")])
    got = [(r.bus_code, r.next_bus_code, r.headway_seconds) for r in headways.bus_bunching_events(spark, folder).collect()]
    assert got == [("A", "B", 149)]


def test_vertex_without_distance_gets_no_time(spark):
    latest = spark.createDataFrame(
        [("cg", DAY, "B1", 1, "S1", 1, 11, EIGHT), ("cg", DAY, "B1", 1, "S1", 3, 12, EIGHT + timedelta(minutes=1))],
        "city string, service_date date, bus_code string, trip_num int, shape_id string, seq long, gps_id long, "
        "timestamp timestamp_ntz")
    vertices = spark.createDataFrame([("cg", "S1", 1, 100.0), ("cg", "S1", 2, None), ("cg", "S1", 3, 100.0)],
                                     "city string, shape_id string, seq long, dist_traveled double")
    assert {r.seq: r.passage_time for r in mt.interpolate_passages(latest, vertices).collect()}[2] is None


def test_leading_walk_is_untimed_when_its_bus_is_missing(spark):
    legs = [(1, 1, 1, "WALK", EIGHT, 5.0, None, None, None, None), (1, 1, 3, "WALK", EIGHT, 4.0, None, None, None, None)]
    candidates = spark.createDataFrame(
        legs, "otp_user_trip_id long, otp_itinerary_id int, otp_leg_id int, otp_mode string, otp_start_time timestamp_ntz, "
              "otp_duration_mins double, bt_start_time timestamp_ntz, bt_end_time timestamp_ntz, bt_bus_code string, bt_trip_num int")
    got = {r.otp_leg_id: r.bt_end_time for r in inf.choose_feasible_legs(candidates).collect()}
    assert got == {1: None, 3: datetime(2019, 4, 1, 0, 4)}


def test_overlapping_feed_versions(spark):
    feeds = spark.createDataFrame(
        [("a", "cg", date(2019, 4, 1), date(2019, 4, 10)), ("b", "cg", date(2019, 4, 5), date(2019, 4, 6)),
         ("c", "cg", date(2019, 4, 20), None), ("x", "rec", date(2019, 1, 1), None)],
        "feed_id string, city string, valid_from date, valid_to date")
    days = spark.createDataFrame([(date(2019, 4, d),) for d in (1, 4, 5, 6, 7, 10, 11, 20, 30)] + [(None,)], "day date")
    joined = network.with_feed(days, feeds, "cg", "day")
    assert {r.day and r.day.day: r.feed_id for r in joined.collect()} == {
        1: "a", 4: "a", 5: "b", 6: "b", 7: "a", 10: "a", 11: None, 20: "c", 30: "c", None: None}
