"""Approximate figures stay within their stated error of the exact ones, on real tables."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from busweave.functions.codes import normalize_route
from busweave.functions.times import minutes_between
from busweave.plans import reports
from busweave.plans.context import TransitData


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_riders_estimate(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {(r.date, r.route): r.riders_estimate
           for r in reports.approx_distinct_riders(spark, tables).collect()}
    b = spark.read.parquet(f"{tables}/boardings.parquet")
    exact = {(r.date, r.route): r.n for r in b.groupBy(
        F.to_date("o_boarding_datetime").alias("date"),
        normalize_route("o_route").alias("route")).agg(
        F.count_distinct("cardNum").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_ride_quantiles_rank_bounds(spark, sf001):
    got = {r.otp_route: r for r in reports.approx_ride_duration_quantiles(spark, sf001).collect()}
    d = TransitData(spark, sf001)
    rides = defaultdict(list)
    for r in d.feasible.filter(F.col("otp_mode") == "BUS").select(
            "otp_route", minutes_between("bt_start_time", "bt_end_time").alias("v")).collect():
        rides[r.otp_route].append(r.v)
    assert set(got) == set(rides)
    for route, vals in rides.items():
        vals.sort()
        n = len(vals)
        assert got[route].n_rides == n
        for q, v in ((0.5, got[route].p50), (0.9, got[route].p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)
