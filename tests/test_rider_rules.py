"""Hand-worked cases of the rules on taps, validation and transfers, on rows built here."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from busweave.operators import inference as inf
from busweave.operators import matching as mt
from busweave.operators import transfers as tr
from tests.test_inference_rules import CAND_SCHEMA, METRIC_SCHEMA, PASS_SCHEMA
from tests.test_matching_rules import _anchors, _trips

DAY = date(2019, 4, 1)
T = datetime(2019, 4, 1, 8)
MATCHES = ("otp_user_trip_id long, otp_itinerary_id int, otp_leg_id int, otp_route string, otp_from_stop_id long, "
           "otp_to_stop_id long, otp_start_time timestamp_ntz, otp_end_time timestamp_ntz, otp_date date, "
           "otp_duration_mins double, o_busCode string, o_tripNum int, o_boarding_datetime timestamp_ntz, o_stopPointId long")


def at(minutes: float, days: int = 0) -> datetime:
    return T + timedelta(minutes=minutes, days=days)


def passage(day: int, trip: int, stop: int, minutes: float, bus: str = "B1", route: str = "022") -> tuple:
    return (DAY + timedelta(days=day), route, trip, "S", stop, bus, 1, stop, at(minutes, day), "NO_PROBLEM")


def test_loop_trips_between_end_anchors(spark):
    assert _trips(mt.loop_trips(_anchors(spark, [], [0, 10, 20]))) == [(0, 10, "NO_PROBLEM"), (11, 20, "NO_PROBLEM")]
    assert mt.loop_trips(_anchors(spark, [5], [0, 10])).count() == 0


@pytest.fixture(scope="module")
def pinned_inputs(spark):
    """Tap 1 rides trip 1, whose number is used again next day; tap 2 only finds next day's passage; tap 3's bus changed trips."""
    plan = ("022", 10, 20, at(0), at(20), DAY, 20.0)
    matches = spark.createDataFrame(
        [(tap, 1, 2, *plan, "B1", trip, at(1), 10) for tap, trip in ((1, 1), (2, 2), (3, 3))], MATCHES)
    passages = spark.createDataFrame(
        [passage(0, 1, 20, 0), passage(0, 1, 20, 25), passage(0, 1, 20, 31), passage(1, 1, 20, 5), passage(1, 2, 20, 5),
         passage(0, 1, 20, 9, bus="B2"), passage(0, 1, 20, 9, route="031")], PASS_SCHEMA)
    walk = [(tap, 1, 1, "WALK", None, at(-5), at(-2), 2.5, None, None, None, None, None, None, None) for tap in (1, 2, 3)]
    ride = [(1, 1, 2, "BUS", "022", at(0), at(20), 20.0, "B9", 7, at(2), at(22), 0, 0, 20.0)]
    candidates = spark.createDataFrame(walk + ride, CAND_SCHEMA)
    for name, kind in {"otp_date": "date", "otp_from_stop_id": "long", "otp_to_stop_id": "long"}.items():
        candidates = candidates.selectExpr("*", f"CAST(NULL AS {kind}) AS {name}")
    return matches, passages, candidates


def test_pinned_leg_ends_on_its_own_day(pinned_inputs):
    rows = inf.pin_first_legs(*pinned_inputs).collect()
    assert sorted((r.otp_user_trip_id, r.otp_leg_id, r.bt_bus_code, r.bt_start_time, r.bt_end_time, r.bt_duration_mins)
                  for r in rows) == [(1, 1, None, None, None, None), (1, 2, "B1", at(1), at(25), 24.0)]


def test_pinned_leg_may_ignore_trip_numbers(pinned_inputs):
    rows = inf.pin_first_legs(*pinned_inputs, same_trip=False).where("otp_mode = 'BUS'").collect()
    assert {(r.otp_user_trip_id, r.bt_end_time) for r in rows} == {(1, at(25)), (2, at(25)), (3, at(25))}


def test_summary_and_metrics(spark):
    legs = spark.createDataFrame(
        [(1, 1, 1, "WALK", None, None, None, None, None, None, at(-6), at(-1), at(-5), at(0), DAY, 9),
         (1, 1, 2, "BUS", 10, 20, 0.0, 0.0, 0.0, 1.0, at(0), at(20), at(2), at(24), DAY, 9),
         (1, 1, 4, "BUS", 30, 40, 5.0, 5.0, 0.0, 2.0, at(30), at(45), at(40), at(50), DAY, 9),
         (1, 2, 1, "WALK", None, None, None, None, None, None, at(0), at(9), at(0), at(9), DAY, 9)],
        "otp_user_trip_id long, otp_itinerary_id int, otp_leg_id int, otp_mode string, otp_from_stop_id long, "
        "otp_to_stop_id long, from_stop_lat double, from_stop_lon double, to_stop_lat double, to_stop_lon double, "
        "otp_start_time timestamp_ntz, otp_end_time timestamp_ntz, bt_start_time timestamp_ntz, "
        "bt_end_time timestamp_ntz, date date, card_num long")
    summary = inf.summarize_itineraries(legs)
    assert [tuple(r) for r in summary.collect()] == [
        (DAY, 9, 1, 1, 10, 40, 0.0, 0.0, 0.0, 2.0, at(-6), at(45), at(-5), at(50), 2)]
    taps = spark.createDataFrame([(1, 9, at(1), 0.0, 0.001, at(65), 0.0, None)],
        "o_boarding_id long, cardNum long, o_boarding_datetime timestamp_ntz, o_stop_lat double, o_stop_lon double, "
        "next_o_boarding_datetime timestamp_ntz, next_o_stop_lat double, next_o_stop_lon double")
    m = inf.validation_metrics(summary, taps).first()
    # A thousandth of a degree along the equator is 111.32 m.
    assert (m.start_diff, m.next_start_diff, m.origin_dist, m.next_origin_dist) == (360, 900, 0.11132, None)
    assert (m.sch_duration_mins, m.obs_duration_mins) == (51.0, 55.0)


def test_penalty_rank(spark):
    metrics = spark.createDataFrame([(1, i, 9, gap, 0, 0., 0., 1., mins) for i, gap, mins in
                                     ((1, 60, 20.0), (2, 30, 21.0), (3, 55, 20.0), (4, None, 1.0))], METRIC_SCHEMA)
    summary = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (1, 3, 2), (1, 4, 1)],
                                    "trip_id long, otp_itinerary_id int, num_transfers int")
    rows = inf.penalty_rank(metrics, summary).orderBy("rank").collect()
    assert [(r.otp_itinerary_id, r.penalty) for r in rows] == [(1, 1330.0), (2, 1330.0), (3, 1330.0), (4, None)]


def test_leg_counts(spark):
    rows = [(1, 1, leg, mode) for leg, mode in enumerate(["WALK", "BUS", "WALK", "BUS", "WALK"], 1)] + [(1, 1, 2, "BUS"), (1, 2, 1, "BUS")]
    found = inf.itineraries_with_leg_count(spark.createDataFrame(
        rows, "otp_user_trip_id long, otp_itinerary_id int, otp_leg_id int, otp_mode string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 5, 2, True), (1, 2, 1, 1, False)]


def test_transfers_by_hour_and_extremes(spark):
    gaps = spark.createDataFrame([(1, 1, at(0), 4_200), (1, 1, at(59), 4_201), (2, 1, at(60), 6_001), (2, 1, at(61), 6_000)],
                                 "otp_user_trip_id long, otp_itinerary_id int, first_boarding timestamp_ntz, gap_seconds long")
    assert sorted(map(tuple, tr.late_transfers_by_hour(gaps).collect())) == [(8, 1, 1, 50.0), (9, 2, 0, 100.0)]
    assert [tuple(r) for r in tr.extreme_transfers(gaps).collect()] == [(2, 1, 6_001, 1)]


def test_latest_ping_per_vertex(spark):
    rows = [("cg", DAY, "B1", 1, "S", 5, 1, at(0), "NO_PROBLEM"), ("cg", DAY, "B1", 1, "S", 5, 2, at(1), "OUTLIER_POINT"),
            ("cg", DAY, "B1", 1, "S", 5, 3, at(1), "NO_PROBLEM"), ("cg", DAY, "B1", 1, None, None, 4, at(9), "NO_SHAPE")]
    pings = spark.createDataFrame(rows, "city string, service_date date, bus_code string, trip_num int, shape_id string, "
                                        "seq long, gps_id long, timestamp timestamp_ntz, problem string")
    for name in mt.PING_COLUMNS:
        pings = pings.selectExpr("*", f"0.0D AS {name}")
    assert [(r.gps_id, r.timestamp) for r in mt.latest_ping_per_vertex(pings).collect()] == [(3, at(1))]


TAPS = ("o_boarding_id long, cardNum long, o_route string, o_busCode string, o_tripNum int, o_stopPointId long, "
        "o_boarding_datetime timestamp_ntz, next_o_boarding_datetime timestamp_ntz, next_o_stop_lat double, next_o_stop_lon double")
