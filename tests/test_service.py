"""Dwell times, segment speeds, timetable delays, and the way back from exported stop events."""

from __future__ import annotations

from datetime import date, datetime

from busweave.plans import feeds, service
from busweave.sources import passages
from tests.conftest import assert_same_rows

DAY = date(2019, 4, 1)
PASSAGES = ("service_date date, route string, tripNum int, shapeId string, shapeSequence long, busCode string, "
            "gpsPointId long, stopPointId long, gps_datetime timestamp_ntz, problem string")


def at(hour, minute=0, second=0):
    return datetime(2019, 4, 1, hour, minute, second)


def test_dwell_counts_good_pings_at_the_stop(spark):
    pings = [("cg", DAY, "B1", 1, "S1", seq, time, problem) for seq, time, problem in [
        (5, at(8, 0, 40), "NO_PROBLEM"), (5, at(8, 0, 10), "NO_PROBLEM"), (5, at(8, 1, 10), "NO_PROBLEM"),
        (5, at(8, 9), "OUTLIER_POINT"), (6, at(8, 2), "NO_PROBLEM"), (9, at(8, 3), "NO_PROBLEM")]]
    classified = spark.createDataFrame(pings, "city string, service_date date, bus_code string, trip_num int, "
                                              "shape_id string, seq long, timestamp timestamp_ntz, problem string")
    stops = spark.createDataFrame([("cg", "S1", 5, 70), ("cg", "S1", 9, 71)],
                                  "city string, shape_id string, shape_pt_sequence long, stop_id long")
    got = {r.stop_id: (r.first_ping, r.last_ping, r.dwell_seconds, r.n_pings)
           for r in service.dwell_times(classified, stops).collect()}
    assert got == {70: (at(8, 0, 10), at(8, 1, 10), 60, 3), 71: (at(8, 3), at(8, 3), 0, 1)}


def test_segment_speed_is_the_median_of_real_runs(spark):
    def trip(bus, *calls):
        return [(DAY, "022", 1, "S1", seq, bus, None, seq, time, "BETWEEN") for seq, time in calls]
    rows = (trip("A", (1, at(8)), (1, at(8, 0, 30)), (3, at(8, 1)), (4, at(8, 1)), (5, at(8, 3)))  # 24 km/h, then no time
            + trip("B", (1, at(8, 30)), (3, at(8, 32))))  # 12 km/h
    vertices = [("cg", "S1", "022", "10", seq, -7.0, -35.0, dist) for seq, dist in [(1, 0.0), (2, 9.0), (3, 400.0), (4, 500.0), (5, None)]]
    shape = spark.createDataFrame(vertices, "city string, shape_id string, route string, route_frequency string, seq long, "
                                            "lat double, lon double, dist_traveled double")
    got = [(*r[:6], round(r.median_kmh, 6)) for r in service.segment_speeds(spark.createDataFrame(rows, PASSAGES), shape).collect()]
    assert got == [("022", "S1", 1, 3, 8, 2, 18.0)]


def test_delays_take_the_nearest_passage_within_reach(spark):
    seen = [(DAY, "022", 1, "S1", 1, "A", None, 7, time, "BETWEEN") for time in (at(8, 0), at(8, 10), at(8, 10), at(12, 0))]
    calls = [("S1", "022", trip, 7, time, 1) for trip, time in [
        ("tie", "08:05:00"), ("late", "08:09:00"), ("early", "08:12:00"), ("exact", "08:10:00"), ("missed", "13:30:00"),
        ("reached", "13:29:59"), ("night", "25:10:00"), ("unread", "soon"), ("open", None)]]
    calls += [("S1", "022", "elsewhere", 8, "08:00:00", 2), ("S2", "023", "idle", 7, "08:00:00", 1)]
    timetable = spark.createDataFrame(calls, "shape_id string, route_id string, trip_id string, stop_id long, "
                                             "arrival_time string, stop_sequence int")
    got = service.delays(spark.createDataFrame(seen, PASSAGES), timetable).collect()
    assert {r.trip_id: r.delay_seconds for r in got} == {
        "tie": -300, "late": 60, "early": -120, "exact": 0, "missed": None, "reached": -5399, "night": None, "elsewhere": None}
    assert {r.scheduled_time for r in got if r.trip_id == "night"} == {datetime(2019, 4, 2, 1, 10)}


def test_exported_text_comes_back_as_it_was(spark, tmp_path):
    # Made-up codes that a careless CSV reader would change.
    codes = ["007", "a,b", 'say "hi"', "two\nlines", "\r", " outer ", "São João", "", "\\", None]
    rows = spark.createDataFrame([(DAY, "022", i, code, i, code, None, 7, at(8, i), "BETWEEN") for i, code in enumerate(codes)]
                                 + [(DAY, "022", 1, "S", 1, "B", 1, 7, None, "NO_SHAPE")], PASSAGES)
    passages.write_passages_by_day(rows, f"{tmp_path}/days")
    back = passages.read_passages_by_day(spark, f"{tmp_path}/days")
    assert_same_rows(back.collect(), rows.filter("gps_datetime IS NOT NULL").collect(), "codes")


def test_reloaded_events_equal_the_clean_passages(spark, odd):
    got = feeds.reload_exported_stop_events(spark, odd).collect()
    assert_same_rows(got, feeds.clean_stop_passages(spark, odd).collect(), "reloaded")
