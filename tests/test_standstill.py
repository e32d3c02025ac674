"""Standstill hotspots against a plain-Python version that compares all pairs."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from math import asin, cos, radians, sin, sqrt

from busweave.operators import standstill

PINGS = ("city string, service_date date, bus_code string, latitude double, longitude double, timestamp timestamp_ntz, "
         "line_code string")


def metres(a, b):
    p, q = radians(a[0]), radians(b[0])
    h = sin((q - p) / 2) ** 2 + cos(p) * cos(q) * sin(radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6_371_000 * asin(sqrt(h))


def by_all_pairs(pings, stops):
    days = defaultdict(list)
    for p in pings:
        days[p[:3]].append(p)
    still = [p for day in days.values() for p in day
             if any(30 <= (q[5] - p[5]).total_seconds() <= 120 and metres(p[3:5], q[3:5]) <= 20 for q in day)]
    near = [[j for j, q in enumerate(still) if q[0] == p[0] and metres(p[3:5], q[3:5]) <= 50] for p in still]
    core = {i for i, js in enumerate(near) if len({still[j][1:3] for j in js}) >= 3}
    spots, seen = [], set()
    for i in core:
        group, todo = set(), [i]
        while todo:
            j = todo.pop()
            if j not in seen:
                seen.add(j)
                group.add(j)
                todo += [k for k in near[j] if k in core]
        if group:
            rows = [still[j] for j in group]
            middle = [sum(r[c] for r in rows) / len(rows) for c in (3, 4)]
            away = [metres(middle, s[1:]) for s in stops if s[0] == rows[0][0]]
            spots.append((rows[0][0], len(rows), len({r[1:3] for r in rows}), *middle, min(away, default=None)))
    return sorted(spots, key=lambda s: (s[0], -s[1], -s[2], s[3]))


def test_hotspots_equal_all_pairs(spark):
    """Made-up buses that stand along a street, at scattered places and, once, alone."""
    rng, pings = random.Random(5), set()
    for bus in range(60):
        city, day, at = rng.choice(["cg", "rec"]), date(2019, 4, 1 + bus % 3), datetime(2019, 4, 1, 8)
        for _ in range(4):
            lat, lon = -7.2 + rng.choice([0, 0.004]) + rng.random() * 0.0003, -35.9 + rng.random() * 0.012
            for _ in range(rng.choice([1, 2, 3])):
                at += timedelta(seconds=rng.choice([29, 30, 60, 120, 121]))
                pings.add((city, day, f"b{bus}", lat + rng.random() * 1e-4, lon + rng.random() * 1e-4, at, "022"))
            at += timedelta(minutes=10)
    stops = [("cg", -7.2, -35.9), ("cg", -7.196, -35.89)]
    expected = by_all_pairs(pings, stops)
    assert len(expected) > 4 and max(s[1] for s in expected) > 8
    got = standstill.standstill_hotspots(
        spark.createDataFrame(sorted(pings), PINGS), spark.createDataFrame(stops, "city string, stop_lat double, stop_lon double"),
        lambda df: df.checkpoint()).orderBy("city", "hotspot").collect()
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert (g.city, g.n_pings, g.n_bus_days) == e[:3]
        assert abs(g.lat - e[3]) < 1e-9 and abs(g.lon - e[4]) < 1e-9
        assert g.stop_m == e[5] or abs(g.stop_m - e[5]) < 1e-3
    assert [g.hotspot for g in got if g.city == "cg"] == list(range(1, 1 + sum(g.city == "cg" for g in got)))


def test_two_clouds_that_only_their_edges_connect(spark):
    """Positions in neighbouring cubes of which one pair alone is within reach."""
    step = 1 / 111_195  # about a metre of latitude
    places = [("cg", i * step, 0.0) for i in (-8, -2, 41, 70)]
    for lengths, groups in ((places, 1), ([places[0], places[2]], 1), ([places[0], places[3]], 2)):
        core = spark.createDataFrame(lengths, "city string, latitude double, longitude double").withColumn(
            "cube", standstill._cube(50))
        assert standstill.group_places(core, lambda df: df.checkpoint()).select("group").distinct().count() == groups
