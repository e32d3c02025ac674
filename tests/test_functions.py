"""Scalar rules: route codes, terminal codes, distances, strict time parsing."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from busweave.functions.codes import is_terminal_code, normalize_route
from busweave.functions.geo import geodesic_m, haversine_m
from busweave.functions.times import parse_dmy_seconds, parse_iso_seconds


def test_normalize_route(spark):
    df = spark.createDataFrame([("22.0",), ("22",), ("944",), ("1234",), ("7",), (None,)], "r string")
    got = [r[0] for r in df.select(normalize_route("r")).collect()]
    assert got == ["022", "022", "944", "1234", "007", None]


def test_terminal_codes(spark):
    df = spark.createDataFrame([("12345",), ("AA508",), ("",), ("12a",)], "c string")
    assert [r[0] for r in df.select(is_terminal_code("c")).collect()] == [True, False, False, False]


def test_haversine_tenth_of_a_kilometre(spark):
    df = spark.createDataFrame([(-7.250, -35.9, -7.251, -35.9)], "a double, b double, c double, d double")
    (h,) = df.select(haversine_m("a", "b", "c", "d")).first()
    assert abs(h - 111.195) < 1e-3


def _vincenty(lat1, lon1, lat2, lon2):
    """Plain-Python Vincenty inverse iterated to convergence, the expected value here."""
    a, f = 6378137.0, 1 / 298.257223563
    b = (1 - f) * a
    big_l = math.radians(lon2 - lon1)
    u1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    lam = big_l
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(math.cos(u2) * sl, math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * cl)
        if ss == 0:
            return 0.0
        cs = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * cl
        sig = math.atan2(ss, cs)
        sa = math.cos(u1) * math.cos(u2) * sl / ss
        c2a = 1 - sa * sa
        c2m = cs - 2 * math.sin(u1) * math.sin(u2) / c2a if c2a else 0.0
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev, lam = lam, big_l + (1 - c) * f * sa * (sig + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m)))
        if abs(lam - prev) < 1e-13:
            break
    u = c2a * (a * a - b * b) / (b * b)
    aa = 1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))
    bb = u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))
    ds = bb * ss * (c2m + bb / 4 * (cs * (-1 + 2 * c2m * c2m) - bb / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return b * aa * (sig - ds)


def test_geodesic_matches_converged_vincenty(spark):
    pts = [(-37.95103342, 144.42486789, -37.65282114, 143.92649554),
           (-7.2264728, -35.883289, -7.1862272, -35.8017002),
           (-25.4398, -49.2220, -25.4757, -49.2923),
           (-8.01, -34.88, -8.01, -34.88)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geodesic_m("a", "b", "c", "d")).collect()]
    for g, p in zip(got, pts):
        want = _vincenty(*p)
        assert abs(g - want) <= 1e-6 * max(want, 1.0)
    assert abs(got[0] - 54972.271) < 1e-3


def test_geodesic_null_input(spark):
    df = spark.createDataFrame([(None, 1.0, 1.0, 1.0)], "a double, b double, c double, d double")
    assert df.select(geodesic_m("a", "b", "c", "d")).first()[0] is None


def test_strict_time_parsing(spark):
    df = spark.createDataFrame([("2019-04-01 10:00:00", "01-04-2019 10:00:00"),
                                ("2019-04-01", "1-04-2019 10:00:00"),
                                ("2019-02-30 10:00:00", "-")], "a string, b string")
    rows = df.select(parse_iso_seconds("a").alias("a"), parse_dmy_seconds("b").alias("b")).collect()
    assert rows[0].a is not None and rows[0].b == rows[0].a
    assert rows[1].a is None and rows[1].b is None
    assert rows[2].a is None and rows[2].b is None


def test_no_python_in_expressions(spark):
    df = spark.createDataFrame([(-7.25, -35.9, -7.26, -35.8)], "a double, b double, c double, d double")
    plan = df.select(geodesic_m("a", "b", "c", "d"), haversine_m("a", "b", "c", "d"),
                     F.lit(1))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan
