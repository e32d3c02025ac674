"""Results kept by day, fare windows and missed connections."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from busweave.operators import transfers as tr
from busweave.plans import daily, inference
from busweave.sources.days import DayStore
from tests.conftest import assert_same_rows

DAY = date(2019, 4, 1)
T = datetime(2019, 4, 1, 8)


def at(minutes: float) -> datetime:
    return T + timedelta(minutes=minutes)


def test_half_written_days_are_never_read(spark, tmp_path):
    store = DayStore(spark, str(tmp_path))
    rows = spark.createDataFrame([(1,), (2,)], "n int")
    store.write_day(DAY, {"a": rows, "b": rows})
    rows.write.parquet(f"{tmp_path}/a/run=stopped")  # what a stopped run leaves behind
    assert store.read("a").count() == 2
    store.write_day(DAY + timedelta(days=1), {"a": rows, "b": rows})
    store.write_day(DAY, {"a": rows.limit(0), "b": rows.limit(1)})
    assert (store.read("a").count(), store.read("b").count(), store.read("a", [DAY]).count()) == (2, 3, 0)


def test_a_stopped_backfill_ends_like_a_clean_one(spark, sf0001, tmp_path, monkeypatch):
    clean = daily.backfill_inferred_trips(spark, sf0001, f"{tmp_path}/clean").collect()
    write, written = DayStore.write_day, []

    def stops_after_two(store, day, tables):
        if len(written) == 2:
            raise RuntimeError("stopped")
        written.append(day)
        write(store, day, tables)

    monkeypatch.setattr(DayStore, "write_day", stops_after_two)
    with pytest.raises(RuntimeError):
        daily.backfill_inferred_trips(spark, sf0001, f"{tmp_path}/stopped", days_together=3)
    monkeypatch.setattr(DayStore, "write_day", write)
    store = DayStore(spark, f"{tmp_path}/stopped")
    before = store.finished()
    assert sorted(before) == sorted(written)
    resumed = daily.backfill_inferred_trips(spark, sf0001, f"{tmp_path}/stopped").collect()
    assert_same_rows(resumed, clean)
    assert {day: store.finished()[day] for day in before} == before
    for name in ("planned_legs", "inferred_trips", "inferred_trip_legs"):
        columns = store.read(name).columns
        assert_same_rows(store.read(name).collect(), DayStore(spark, f"{tmp_path}/clean").read(name).select(columns).collect())
    assert sum(r.n_inferred_trips for r in clean) == inference.select_inferred_trips(spark, sf0001).count()
    assert sum(r.n_inferred_legs for r in clean) == inference.inferred_trip_legs(spark, sf0001).count()


def test_period_quantiles_stay_within_their_rank_error(spark):
    rng = random.Random(2)
    values = [("ride", DAY + timedelta(days=d), round(rng.gauss(20 + d, 5), 1)) for d in range(4) for _ in range(6_000 if d else 1)]
    summaries = spark.createDataFrame(values, "metric string, day date, value double").groupBy("metric", "day").agg(
        F.count("*").alias("n_values"), F.kll_sketch_agg_double("value", F.lit(daily.SKETCH_WIDTH)).alias("sketch"))
    rows = daily.period_quantiles(summaries).collect()
    assert len(rows) == 10
    for r in rows:
        inside = sorted(v for _, day, v in values if r.first_day <= day <= r.last_day)
        assert r.n_values == len(inside) and r.p25 <= r.p50 <= r.p75 <= r.p90
        for name, q in daily.QUANTILES.items():
            low, high = inside.index(r[name]) + 1, len(inside) - inside[::-1].index(r[name])
            allowed = max(1, 0.01 * len(inside))
            assert low - allowed <= q * len(inside) <= high + allowed


def test_missed_connections(spark):
    """Trip 1 waits 15 minutes for the next bus, trip 2 catches its bus at the last moment, trip 3 finds no other bus."""
    planned, rides, candidates = [], [], []
    for trip, left in ((1, 8), (2, 10), (3, 8)):
        planned += [(trip, 1, 1, "WALK", None, 9.0), (trip, 1, 2, "BUS", "022", 5.0), (trip, 1, 3, "WALK", None, 2.5),
                    (trip, 1, 4, "WALK", None, 1.5), (trip, 1, 5, "BUS", "031", 5.0), (trip, 1, 6, "WALK", None, 3.0)]
        rides += [(trip, 1, 2, at(0), at(6)), (trip, 1, 5, at(left), at(30))]
        candidates += [(trip, 1, 5, at(left)), (trip, 1, 5, at(9.9))] + ([(trip, 1, 5, at(23)), (trip, 1, 5, at(40))] if trip < 3 else [])
    key = "otp_user_trip_id long, otp_itinerary_id int, otp_leg_id int"
    changes = tr.connections(
        spark.createDataFrame(planned, f"{key}, otp_mode string, otp_route string, otp_duration_mins double"),
        spark.createDataFrame(rides, f"{key}, bt_start_time timestamp_ntz, bt_end_time timestamp_ntz"),
        spark.createDataFrame(candidates, f"{key}, bt_start_time timestamp_ntz"))
    assert [tuple(r) for r in tr.missed_connections(changes).collect()] == [("022", "031", 3, 2, 1, 15.0)]
