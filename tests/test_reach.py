"""Earliest arrivals against a plain shortest-path search over stops, passages and walks."""

from __future__ import annotations

import heapq
import math
import random
from datetime import date

import pytest

from busweave.operators import reach
from busweave.plans.reach import CITY_CENTRE, observed_isochrones

DAY = date(2019, 4, 1)
PASSAGES = "service_date date, route string, bus_code string, trip_num int, shape_id string, stop_id long, at_s long"


def metres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def plain_search(positions: dict, runs: dict, origin: tuple, limit: float = 4_200) -> dict:
    """Seconds to every stop; a state also says whether the last step was a walk."""
    queue = [(metres(origin, p) / 1.33, s, True) for s, p in positions.items() if metres(origin, p) <= 1_600]
    heapq.heapify(queue)
    done, best = set(), {}
    while queue:
        at, stop, walked = heapq.heappop(queue)
        if at > limit or (stop, walked) in done:
            continue
        done.add((stop, walked))
        best[stop] = min(at, best.get(stop, at))
        for run in runs.values():
            boards = [t for s, t in run if s == stop and t >= at + 60]
            if boards:
                for s, t in run:
                    if t > min(boards):
                        heapq.heappush(queue, (t, s, False))
        if not walked and stop in positions:
            for s, p in positions.items():
                if s != stop and metres(positions[stop], p) <= 1_600:
                    heapq.heappush(queue, (at + metres(positions[stop], p) / 1.33, s, True))
    return best


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_arrivals_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    origin = (-7.22, -35.88)
    positions = {s: (origin[0] + rng.uniform(-.1, .1), origin[1] + rng.uniform(-.1, .1)) for s in range(60)}
    positions[60] = (origin[0] + .005, origin[1])
    runs = {}
    for bus in range(40):
        at, run = rng.randrange(-600, 3_000), []
        for stop in rng.sample(range(62), 8):  # stop 61 has no position: it can be ridden to, not walked to
            run.append((stop, at))
            at += rng.choice([0, 60, 200, 500])
        runs[bus] = run
    runs[40] = [(60, 600), (1, 900), (61, 1_000)]
    rows = [(DAY, "022", str(bus), 1, "s", stop, at) for bus, run in runs.items() for stop, at in run]
    rows += [(DAY, None, "x", 1, "s", 60, 500), (DAY, None, "x", 1, "s", 59, 501)]
    stops = spark.createDataFrame([("f", s, *p) for s, p in positions.items()], "feed_id string, stop_id long, stop_lat double, stop_lon double")
    days = spark.createDataFrame([(DAY, "f")], "service_date date, feed_id string")
    found = reach.earliest_arrivals(days, spark.createDataFrame(rows, PASSAGES), stops, origin, lambda df: df.checkpoint())
    expected = plain_search(positions, runs, origin)
    assert {r.stop_id: r.arrival_s for r in found.collect()} == pytest.approx(expected)
    assert 61 in expected


def test_walks_and_boarding_time(spark):
    """A bus 59 s after arrival is missed, one after 60 s is caught, and nobody walks twice in a row."""
    origin, step = (0.0, 0.0), 1_330 / 6_371_000 * 180 / math.pi  # 1,000 s on foot
    stops = [("f", 1, step, 0.0), ("f", 2, 2 * step, 0.0), ("f", 3, 0.5, 0.0), ("f", 4, 0.5 + step, 0.0), ("f", 5, 0.5 + 2 * step, 0.0)]
    early = [(DAY, "a", "b", 1, "s", 1, 1_059), (DAY, "a", "b", 1, "s", 3, 1_100)]
    late = [(DAY, "a", "b", 2, "s", 1, 1_061), (DAY, "a", "b", 2, "s", 3, 2_000)]
    found = reach.earliest_arrivals(
        spark.createDataFrame([(DAY, "f")], "service_date date, feed_id string"), spark.createDataFrame(early + late, PASSAGES),
        spark.createDataFrame(stops, "feed_id string, stop_id long, stop_lat double, stop_lon double"), origin,
        lambda df: df.checkpoint())
    assert {r.stop_id: round(r.arrival_s) for r in found.collect()} == {1: 1_000, 3: 2_000, 4: 3_000}


def test_job_bands_every_day(spark, sf0001):
    rows = observed_isochrones(spark, sf0001, CITY_CENTRE).collect()
    assert len({(r.service_date, r.stop_id) for r in rows}) == len(rows) > 0
    for r in rows:
        assert r.travel_mins <= 70 and r.band == ("0-30" if r.travel_mins <= 30 else "30-60" if r.travel_mins <= 60 else "60-70")
