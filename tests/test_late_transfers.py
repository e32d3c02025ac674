"""What long transfers are made of, on a hand-worked itinerary."""

from __future__ import annotations

from datetime import date, datetime

from busweave.operators import transfers as tr

DAY = date(2019, 4, 1)


def at(clock: str) -> datetime:
    return datetime.fromisoformat(f"2019-04-01 {clock}")


def test_ride_walk_wait_buses_and_pause(spark):
    legs = spark.createDataFrame([
        (1, 1, 1, "WALK", None, DAY, None, None, at("07:50:00"), at("08:00:00")),
        (1, 1, 2, "BUS", "022", DAY, "a", 1, at("08:00:00"), at("08:20:00")),
        (1, 1, 3, "WALK", None, DAY, None, None, at("08:20:00"), at("08:25:30")),
        (1, 1, 4, "BUS", "505", DAY, "b", 2, at("09:10:01"), at("09:30:00")),
        (1, 1, 5, "BUS", "303", DAY, "c", 1, at("09:45:00"), at("09:50:00")),
    ], "otp_user_trip_id long, otp_itinerary_id int, otp_leg_id int, otp_mode string, otp_route string, otp_date date, "
       "bt_bus_code string, bt_trip_num int, bt_start_time timestamp_ntz, bt_end_time timestamp_ntz")
    passages = spark.createDataFrame([
        (DAY, "505", "b", 1, at("08:40:00")), (DAY, "505", "b", 2, at("09:00:00")),
        (DAY, "022", "b", 1, at("08:50:00")), (DAY, "022", "b", 3, at("09:00:00")),  # other routes count for the pause
        (DAY, "505", "b", 2, at("09:10:01")), (DAY, "505", "d", 1, at("08:00:00")), (DAY, "505", "e", 1, at("08:59:59")),
        (DAY, "505", "f", 1, at("07:59:59")), (DAY, "505", None, 1, at("08:30:00")),
        (date(2019, 4, 2), "505", "g", 1, at("08:30:00")),
        (DAY, "303", "c", 1, at("09:40:00")),
    ], "service_date date, route string, busCode string, tripNum int, gps_datetime timestamp_ntz")
    transfers = tr.plausible_transfers(tr.transfer_times(legs))
    first, second = sorted(tr.explain_transfers(transfers, legs, passages).collect(), key=lambda r: r.otp_leg_id)
    assert tuple(first) == (1, 1, 2, True, 20.0, 5.5, (4201 - 1530) / 60, 3, 10.0)
    assert tuple(second) == (1, 1, 4, False, 1199 / 60, 0.0, 15.0, 1, None)


def test_no_transfers_give_no_rows(spark):
    legs = spark.createDataFrame([], "otp_user_trip_id long, otp_itinerary_id int, otp_leg_id int, otp_mode string, "
                                     "otp_route string, otp_date date, bt_bus_code string, bt_trip_num int, "
                                     "bt_start_time timestamp_ntz, bt_end_time timestamp_ntz")
    passages = spark.createDataFrame([], "service_date date, route string, busCode string, tripNum int, "
                                         "gps_datetime timestamp_ntz")
    assert tr.explain_transfers(tr.transfer_times(legs), legs, passages).isEmpty()
