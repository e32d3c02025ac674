"""Hand-worked cases of the inference rules, on rows built here."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from busweave.operators import inference as inf

DAY = date(2019, 4, 1)
T = datetime(2019, 4, 1, 8, 0, 0)

CAND_SCHEMA = ("otp_user_trip_id long, otp_itinerary_id int, otp_leg_id int, otp_mode string, "
               "otp_route string, otp_start_time timestamp_ntz, otp_end_time timestamp_ntz, "
               "otp_duration_mins double, bt_bus_code string, bt_trip_num int, "
               "bt_start_time timestamp_ntz, bt_end_time timestamp_ntz, "
               "sched_obs_start_timediff long, sched_obs_end_timediff long, bt_duration_mins double")


def _m(minutes):
    return T + timedelta(minutes=minutes)


def test_feasible_legs_worked_example(spark):
    # walk 2.5 min; bus 08:00-08:20; walk 3.5 min; buses at 08:24 and 08:30
    rows = [
        (1, 1, 1, "WALK", None, _m(-5), _m(-2), 2.5, None, None, None, None, None, None, None),
        (1, 1, 2, "BUS", "022", _m(0), _m(20), 20.0, "B1", 1, _m(0), _m(20), 0, 0, 20.0),
        (1, 1, 3, "WALK", None, _m(20), _m(24), 3.5, None, None, None, None, None, None, None),
        (1, 1, 4, "BUS", "031", _m(25), _m(40), 15.0, "B2", 1, _m(24), _m(40), 60, 0, 16.0),
        (1, 1, 4, "BUS", "031", _m(25), _m(40), 15.0, "B3", 1, _m(30), _m(45), 300, 300, 15.0),
    ]
    got = {r.otp_leg_id: (r.bt_bus_code, r.bt_start_time, r.bt_end_time)
           for r in inf.choose_feasible_legs(spark.createDataFrame(rows, CAND_SCHEMA)).collect()}
    assert got[1] == (None, _m(-2), _m(0))
    assert got[2] == ("B1", _m(0), _m(20))
    assert got[3] == (None, _m(20), _m(24))
    # 08:24 is not strictly after the clock (08:24), so the 08:30 bus is taken.
    assert got[4] == ("B3", _m(30), _m(45))


def test_feasible_legs_clock_starts_at_midnight(spark):
    rows = [
        (2, 1, 1, "BUS", "022", _m(60), _m(80), 20.0, "EARLY", 1, _m(-400), _m(-380), 0, 0, 20.0),
        (2, 1, 1, "BUS", "022", _m(60), _m(80), 20.0, "NEAR", 2, _m(60), _m(80), 0, 0, 20.0),
    ]
    got = inf.choose_feasible_legs(spark.createDataFrame(rows, CAND_SCHEMA)).collect()
    assert [r.bt_bus_code for r in got] == ["EARLY"]


def test_lost_bus_leg_gives_no_row(spark):
    rows = [
        (3, 1, 1, "BUS", "022", _m(0), _m(20), 20.0, "B1", 1, _m(0), _m(20), 0, 0, 20.0),
        (3, 1, 2, "BUS", "031", _m(25), _m(40), 15.0, "B2", 1, _m(10), _m(30), 0, 0, 20.0),
    ]
    got = inf.choose_feasible_legs(spark.createDataFrame(rows, CAND_SCHEMA)).collect()
    assert [r.otp_leg_id for r in got] == [1]


PLAN_SCHEMA = ("otp_date date, otp_user_trip_id long, otp_itinerary_id int, otp_leg_id int, "
               "otp_start_time timestamp_ntz, otp_end_time timestamp_ntz, otp_mode string, "
               "otp_route string, otp_from_stop_id long, otp_to_stop_id long, otp_duration_mins double")
PASS_SCHEMA = ("service_date date, route string, tripNum int, shapeId string, shapeSequence long, "
               "busCode string, gpsPointId long, stopPointId long, gps_datetime timestamp_ntz, "
               "problem string")


def test_departure_tolerance_is_strict(spark):
    legs = spark.createDataFrame([(DAY, 1, 1, 1, T, _m(30), "BUS", "022", 10, 20, 30.0)], PLAN_SCHEMA)
    p = spark.createDataFrame([
        (DAY, "022", 1, "S", 1, "B1", 1, 10, T + timedelta(minutes=89, seconds=59), "NO_PROBLEM"),
        (DAY, "022", 2, "S", 1, "B2", 2, 10, T + timedelta(minutes=90), "NO_PROBLEM"),
        (DAY, "022", 3, "S", 1, "B3", 3, 10, T - timedelta(minutes=89, seconds=59), "NO_PROBLEM"),
        (DAY, "022", 4, "S", 1, "B4", 4, 10, T - timedelta(minutes=90), "NO_PROBLEM"),
    ], PASS_SCHEMA)
    got = sorted(r.bt_bus_code for r in inf.departures(legs, p, 90).collect())
    assert got == ["B1", "B3"]
    assert inf.departures(legs, p, None).count() == 4


def test_arrivals_need_a_later_passage(spark):
    legs = spark.createDataFrame([(DAY, 1, 1, 1, T, _m(30), "BUS", "022", 10, 20, 30.0)], PLAN_SCHEMA)
    p = spark.createDataFrame([
        (DAY, "022", 1, "S", 1, "B1", 1, 10, _m(1), "NO_PROBLEM"),
        (DAY, "022", 1, "S", 9, "B1", 2, 20, _m(25), "NO_PROBLEM"),
        (DAY, "022", 2, "S", 1, "B2", 3, 10, _m(5), "NO_PROBLEM"),
        (DAY, "022", 2, "S", 9, "B2", 4, 20, _m(4), "NO_PROBLEM"),
    ], PASS_SCHEMA)
    arr = inf.arrivals(inf.departures(legs, p, 90), p).collect()
    assert [(r.bt_bus_code, r.bt_duration_mins, r.sched_obs_end_timediff) for r in arr] == [
        ("B1", 24.0, 300)]


METRIC_SCHEMA = ("trip_id long, otp_itinerary_id int, card_num long, start_diff long, "
                 "next_start_diff long, origin_dist double, next_origin_dist double, "
                 "sch_duration_mins double, obs_duration_mins double")


def test_validity_limits(spark):
    rows = [(1, 1, 9, 60, 0, 0.05, 1.0, 10.0, 119.9),
            (2, 1, 9, 60, 0, 0.05, 1.0, 10.0, 120.0),
            (3, 1, 9, 60, 0, 0.1, 1.0, 10.0, 30.0),
            (4, 1, 9, 5400, 0, 0.0, 1.0, 10.0, 30.0),
            (5, 1, 9, 60, 0, None, None, 10.0, 30.0),
            (6, 1, 9, None, 0, 0.0, 0.0, 10.0, 30.0)]
    m = spark.createDataFrame(rows, METRIC_SCHEMA)
    assert sorted(r.trip_id for r in inf.valid_itineraries(m).collect()) == [1, 5]
    assert sorted(r.trip_id for r in inf.valid_itineraries(m, allow_missing=False).collect()) == [1]


def test_inferred_trip_is_shortest_then_smaller_itinerary(spark):
    rows = [(1, 3, 9, 10, 0, 0.0, 0.0, 1.0, 20.0), (1, 2, 9, 50, 0, 0.0, 0.0, 1.0, 20.0),
            (1, 1, 9, 5, 0, 0.0, 0.0, 1.0, 25.0)]
    r = inf.select_inferred_trips(spark.createDataFrame(rows, METRIC_SCHEMA)).collect()
    assert [(x.otp_itinerary_id, x.start_diff) for x in r] == [(2, 50)]


CHOSEN_SCHEMA = ("otp_user_trip_id long, otp_itinerary_id int, otp_leg_id int, otp_mode string, "
                 "otp_route string, otp_from_stop_id long, otp_to_stop_id long, bt_bus_code string, "
                 "bt_trip_num int, bt_start_time timestamp_ntz, bt_end_time timestamp_ntz")


def test_drop_repeated_itineraries(spark):
    rows = [(1, 1, 1, "BUS", "022", 1, 2, "B1", 1, _m(0), _m(10)),
            (1, 2, 1, "WALK", None, None, None, None, None, _m(0), _m(3)),
            (1, 2, 2, "BUS", "022", 1, 2, "B1", 1, _m(0), _m(10)),
            (1, 3, 1, "WALK", None, None, None, None, None, _m(0), _m(4)),
            (2, 5, 1, "BUS", "022", 1, 2, "B1", 1, _m(0), _m(10))]
    kept = inf.drop_repeated_itineraries(spark.createDataFrame(rows, CHOSEN_SCHEMA)).collect()
    assert sorted({(r.otp_user_trip_id, r.otp_itinerary_id) for r in kept}) == [(1, 1), (1, 3), (2, 5)]


def test_complete_itineraries(spark):
    planned = spark.createDataFrame(
        [(DAY, 1, 1, leg, T, T, "BUS", "022", 1, 2, 1.0) for leg in (1, 2, 3)]
        + [(DAY, 1, 2, leg, T, T, "BUS", "022", 1, 2, 1.0) for leg in (1, 2)], PLAN_SCHEMA)
    legs = spark.createDataFrame([(1, 1, 1), (1, 1, 2), (1, 2, 1), (1, 2, 2), (1, 2, 2)],
                                 "otp_user_trip_id long, otp_itinerary_id int, otp_leg_id int")
    got = inf.complete_itineraries(legs, planned).collect()
    assert sorted((r.otp_itinerary_id, r.otp_leg_id) for r in got) == [(2, 1), (2, 2), (2, 2)]
