"""Hand-worked cases of the matcher's rules, on rows built here."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from busweave.operators import matching as mt

DAY = date(2019, 4, 1)
T0 = datetime(2019, 4, 1, 8, 0, 0)

TRAJ_SCHEMA = ("city string, service_date date, bus_code string, gps_id long, idx int, "
               "timestamp timestamp_ntz, latitude double, longitude double, line_code string, "
               "bus_route string, n_pings long, has_shape boolean")
PROFILE_SCHEMA = ("city string, shape_id string, route string, start_lat double, start_lon double, "
                  "end_lat double, end_lon double, is_round boolean, tolerance_m long")
ANCHOR_SCHEMA = ("city string, service_date date, bus_code string, shape_id string, visit int, "
                 "side string, idx int, gps_id long, distance_m double")


def _traj(spark, pings):
    """pings: (idx, seconds after T0, lat) on route 022 at lon -35.9."""
    rows = [("cg", DAY, "B1", i + 1, i, T0 + timedelta(seconds=s), lat, -35.9, "022", "022",
             len(pings), True) for i, s, lat in pings]
    return spark.createDataFrame(rows, TRAJ_SCHEMA)


def _profile(spark, is_round=False):
    return spark.createDataFrame(
        [("cg", "S1", "022", -7.25, -35.9, -7.20, -35.9, is_round, 100)], PROFILE_SCHEMA)


def _visits(spark, pings):
    v = mt.terminal_visits(_traj(spark, pings), _profile(spark))
    return {r.idx: r.visit for r in v.collect()}


def test_visits_split_on_gap(spark):
    # near-start pings at idx 0, 5, 9, at 0 s, 600 s and 1,201 s; far pings between
    far = [(i, 60 * i, -7.22) for i in (1, 2, 3, 4, 6, 7, 8)]
    pings = [(0, 0, -7.25), (5, 600, -7.25), (9, 1201, -7.25)] + far
    assert _visits(spark, pings) == {0: 1, 5: 1, 9: 2}


def test_adjacent_gap_pings_share_a_visit(spark):
    assert _visits(spark, [(0, 0, -7.25), (1, 900, -7.25)]) == {0: 1, 1: 1}


def test_garage_pings_are_ignored(spark):
    rows = [("cg", DAY, "B1", 1, 0, T0, -7.25, -35.9, "REC", "022", 2, True),
            ("cg", DAY, "B1", 2, 1, T0, -7.25, -35.9, "022", "022", 2, True)]
    v = mt.terminal_visits(spark.createDataFrame(rows, TRAJ_SCHEMA), _profile(spark))
    assert [r.idx for r in v.collect()] == [1]


def _anchors(spark, starts, ends):
    rows = [("cg", DAY, "B1", "S1", k, "start", s, s, 1.0) for k, s in enumerate(starts)]
    rows += [("cg", DAY, "B1", "S1", 100 + k, "end", e, e, 1.0) for k, e in enumerate(ends)]
    return spark.createDataFrame(rows, ANCHOR_SCHEMA)


def _trips(df):
    return [(r.first_idx, r.last_idx, r.status) for r in df.orderBy("trip_seq").collect()]


def test_loop_trips(spark):
    assert _trips(mt.loop_trips(_anchors(spark, [0, 10, 20], []))) == [
        (0, 10, "NO_PROBLEM"), (11, 20, "NO_PROBLEM")]


def test_directional_trips_skip_ends(spark):
    got = _trips(mt.directional_trips(_anchors(spark, [0, 20], [10, 15, 30])))
    assert got == [(0, 10, "NO_PROBLEM"), (10, 15, "TRIP_PROBLEM"), (20, 30, "NO_PROBLEM")]


def test_directional_trips_split_last(spark):
    got = _trips(mt.directional_trips(_anchors(spark, [0, 4, 20], [10, 30])))
    assert got == [(0, 4, "TRIP_PROBLEM"), (5, 10, "NO_PROBLEM"), (20, 30, "NO_PROBLEM")]


def test_one_sided_anchors_are_not_directional(spark):
    assert mt.directional_trips(_anchors(spark, [0, 10], [])).count() == 0
    assert mt.loop_trips(_anchors(spark, [0], [])).count() == 0


def test_tolerance_rule(spark):
    rows = [("cg", "S1", "022", -7.25 + 0.001 * v, -35.9, v + 1, 4440.0 * v / 40, "20")
            for v in range(41)]
    pts = spark.createDataFrame(rows, "city string, shape_id string, route string, lat double, "
                                      "lon double, seq long, dist_traveled double, route_frequency string")
    p = mt.profile_shapes(pts).first()
    assert p.tolerance_m == 1203 and p.n_vertices == 41 and not p.is_round


def test_number_trips_outbound_and_return_share_numbers(spark):
    trips = spark.createDataFrame(
        [("cg", DAY, "B1", "OUT", 1, 0, 10, "NO_PROBLEM"), ("cg", DAY, "B1", "OUT", 2, 30, 40, "NO_PROBLEM"),
         ("cg", DAY, "B1", "RET", 1, 8, 25, "NO_PROBLEM"), ("cg", DAY, "B1", "RET", 2, 38, 50, "NO_PROBLEM")],
        "city string, service_date date, bus_code string, shape_id string, trip_seq int, "
        "first_idx int, last_idx int, status string")
    kept = spark.createDataFrame([("cg", DAY, "B1", "OUT", 1), ("cg", DAY, "B1", "RET", 2)],
                                 "city string, service_date date, bus_code string, shape_id string, "
                                 "shape_pos int")
    segs = mt.number_trips(trips, kept).collect()
    got = sorted((r.trip_num, r.shape_id, r.first_idx, r.last_idx) for r in segs)
    # Each return starts after the outbound trip before it and shares its number.
    assert got == [(1, "OUT", 0, 10), (1, "RET", 11, 25), (2, "OUT", 30, 40), (2, "RET", 41, 50)]


def test_assign_pings(spark):
    traj = _traj(spark, [(i, 10 * i, -7.22) for i in range(6)])
    other = spark.createDataFrame(
        [("cg", DAY, "B2", 99, 0, T0, -7.22, -35.9, "022", "022", 1, False)], TRAJ_SCHEMA)
    segs = spark.createDataFrame([("cg", DAY, "B1", 1, "S1", 0, 2, "NO_PROBLEM"),
                                  ("cg", DAY, "B1", 2, "S2", 2, 3, "TRIP_PROBLEM")],
                                 "city string, service_date date, bus_code string, trip_num int, "
                                 "shape_id string, first_idx int, last_idx int, status string")
    a = {(r.bus_code, r.idx): (r.trip_num, r.shape_id, r.segment_status)
         for r in mt.assign_pings_to_trips(traj.unionByName(other), segs).collect()}
    assert a[("B1", 1)] == (1, "S1", "NO_PROBLEM")
    assert a[("B1", 2)] == (2, "S2", "TRIP_PROBLEM")      # the later segment wins
    assert a[("B1", 5)] == (None, None, "OUTLIER_POINT")
    assert a[("B2", 0)] == (-1, None, "NO_SHAPE")
    assert len(a) == 7


def test_snap_tie_goes_to_later_vertex(spark):
    verts = spark.createDataFrame([("cg", "S1", 3, -7.250, -35.9, 0.0), ("cg", "S1", 4, -7.252, -35.9, 222.0)],
                                  "city string, shape_id string, seq long, lat double, lon double, "
                                  "dist_traveled double")
    ping = spark.createDataFrame([("cg", DAY, 1, "S1", -7.251, -35.9)],
                                 "city string, service_date date, gps_id long, shape_id string, "
                                 "latitude double, longitude double")
    s = mt.snap_to_shape(ping, mt.shape_vertex_arrays(verts)).first()
    assert s.seq == 4


def test_interpolation(spark):
    latest = spark.createDataFrame(
        [("cg", DAY, "B1", 1, "S1", 1, 11, T0, "NO_PROBLEM"),
         ("cg", DAY, "B1", 1, "S1", 3, 12, T0 + timedelta(seconds=101), "NO_PROBLEM")],
        "city string, service_date date, bus_code string, trip_num int, shape_id string, seq long, "
        "gps_id long, timestamp timestamp_ntz, problem string")
    verts = spark.createDataFrame([("cg", "S1", 1, 0.0), ("cg", "S1", 2, 100.0),
                                   ("cg", "S1", 3, 400.0), ("cg", "S1", 4, 500.0)],
                                  "city string, shape_id string, seq long, dist_traveled double")
    got = {r.seq: r.passage_time for r in mt.interpolate_passages(latest, verts).collect()}
    assert got == {1: T0, 2: T0 + timedelta(seconds=25), 3: T0 + timedelta(seconds=101), 4: None}


def test_interpolation_equal_distances_and_backwards_time(spark):
    latest = spark.createDataFrame(
        [("cg", DAY, "B1", 1, "S1", 1, 11, T0 + timedelta(seconds=60), "NO_PROBLEM"),
         ("cg", DAY, "B1", 1, "S1", 3, 12, T0, "OUTLIER_POINT")],
        "city string, service_date date, bus_code string, trip_num int, shape_id string, seq long, "
        "gps_id long, timestamp timestamp_ntz, problem string")
    verts = spark.createDataFrame([("cg", "S1", 1, 0.0), ("cg", "S1", 2, 50.0), ("cg", "S1", 3, 100.0)],
                                  "city string, shape_id string, seq long, dist_traveled double")
    got = {r.seq: r.passage_time for r in mt.interpolate_passages(latest, verts).collect()}
    assert got[2] == T0 + timedelta(seconds=30)


CAND_SCHEMA = ("city string, service_date date, bus_code string, shape_id string, route string, "
               "is_round boolean, tolerance_m long, n_shapes long")
TRIP_SCHEMA = ("city string, service_date date, bus_code string, shape_id string, trip_seq int, "
               "first_idx int, last_idx int, status string")
PROF_SCHEMA = ("city string, shape_id string, start_lat double, start_lon double, end_lat double, "
               "end_lon double, max_hop_m double")


def test_choose_directional_shapes(spark):
    cands = spark.createDataFrame(
        [("cg", DAY, "B1", s, "022", False, 100, 3) for s in ("A", "B", "C")], CAND_SCHEMA)
    trips = spark.createDataFrame(
        [("cg", DAY, "B1", "A", 1, 5, 30, "NO_PROBLEM"), ("cg", DAY, "B1", "A", 2, 60, 90, "NO_PROBLEM"),
         ("cg", DAY, "B1", "B", 1, 10, 50, "NO_PROBLEM"), ("cg", DAY, "B1", "B", 2, 95, 130, "NO_PROBLEM"),
         ("cg", DAY, "B1", "C", 1, 0, 3, "NO_PROBLEM")], TRIP_SCHEMA)
    # A runs from P to Q, B from Q to P (A mirrors B), C elsewhere.
    prof = spark.createDataFrame([("cg", "A", -7.20, -35.9, -7.25, -35.9, 200.0),
                                  ("cg", "B", -7.25, -35.9, -7.20, -35.9, 200.0),
                                  ("cg", "C", -7.10, -35.8, -7.12, -35.8, 200.0)], PROF_SCHEMA)
    got = {(r.shape_id, r.role) for r in mt.choose_directional_shapes(cands, trips, prof).collect()}
    assert got == {("B", "main"), ("A", "return")}


def test_choose_directional_keeps_all_with_one_qualifying_shape(spark):
    cands = spark.createDataFrame(
        [("cg", DAY, "B1", s, "022", False, 100, 3) for s in ("A", "B", "C")], CAND_SCHEMA)
    trips = spark.createDataFrame(
        [("cg", DAY, "B1", "A", 1, 5, 30, "NO_PROBLEM"), ("cg", DAY, "B1", "A", 2, 60, 90, "NO_PROBLEM"),
         ("cg", DAY, "B1", "B", 1, 10, 50, "NO_PROBLEM")], TRIP_SCHEMA)
    prof = spark.createDataFrame([(s, 0.0) for s in "ABC"], "shape_id string, x double").select(
        F.lit("cg").alias("city"), "shape_id", *[F.lit(0.0).alias(c) for c in
                                                 ("start_lat", "start_lon", "end_lat", "end_lon")],
        F.lit(1.0).alias("max_hop_m"))
    got = {(r.shape_id, r.role) for r in mt.choose_directional_shapes(cands, trips, prof).collect()}
    assert got == {("A", "all"), ("B", "all"), ("C", "all")}


def test_choose_round_shape(spark):
    cands = spark.createDataFrame([("cg", DAY, "B1", "R", "022", True, 100, 3),
                                   ("cg", DAY, "B1", "D", "022", False, 100, 3),
                                   ("cg", DAY, "B1", "E", "022", False, 100, 3)], CAND_SCHEMA)
    trips = spark.createDataFrame(
        [("cg", DAY, "B1", "R", 1, 3, 40, "NO_PROBLEM"),
         ("cg", DAY, "B1", "D", 1, 3, 20, "NO_PROBLEM"), ("cg", DAY, "B1", "D", 2, 15, 60, "NO_PROBLEM"),
         ("cg", DAY, "B1", "E", 1, 9, 90, "NO_PROBLEM")], TRIP_SCHEMA)
    r = mt.choose_round_shape(cands, trips).collect()
    # R and D both start at 3; D's trips cover 3..60 (58 pings) against R's 38.
    assert [(x.shape_id, x.first_idx, x.n_pings) for x in r] == [("D", 3, 58)]


def test_assign_ties_on_start_go_to_larger_trip_then_shape(spark):
    traj = _traj(spark, [(i, 10 * i, -7.22) for i in range(4)])
    segs = spark.createDataFrame([("cg", DAY, "B1", 1, None, 1, 3, "OUTLIER_POINT"),
                                  ("cg", DAY, "B1", 2, "S2", 1, 2, "NO_PROBLEM"),
                                  ("cg", DAY, "B1", 2, None, 1, 3, "OUTLIER_POINT")],
                                 "city string, service_date date, bus_code string, trip_num int, "
                                 "shape_id string, first_idx int, last_idx int, status string")
    a = {r.idx: (r.trip_num, r.shape_id) for r in mt.assign_pings_to_trips(traj, segs).collect()}
    assert a[1] == (2, "S2") and a[2] == (2, "S2") and a[3] == (2, None)


def _haversine(lat1, lon1, lat2, lon2):
    import math
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 6371000.0 * math.asin(math.sqrt(min(1.0, a)))


def test_pruned_snap_equals_full_search(spark):
    import random
    rnd = random.Random(11)
    verts, pings = [], []
    for k, (dlat, dlon) in enumerate([(0.0005, 0.0), (0.0, 0.0007), (0.0004, 0.0004)]):
        lat, lon = -7.2 - 0.05 * k, -35.9
        for seq in range(1, 301):
            lat += dlat + rnd.uniform(-0.0002, 0.0002)
            lon += dlon + rnd.uniform(-0.0002, 0.0002)
            verts.append(("cg", f"S{k}", seq, lat, lon, float(seq)))
    for gid in range(600):
        k = gid % 3
        v = rnd.choice([x for x in verts if x[1] == f"S{k}"])
        spread = rnd.choice([0.0005, 0.005, 0.05])
        pings.append(("cg", DAY, gid, f"S{k}", v[3] + rnd.uniform(-spread, spread),
                      v[4] + rnd.uniform(-spread, spread)))
    vdf = spark.createDataFrame(verts, "city string, shape_id string, seq long, lat double, "
                                       "lon double, dist_traveled double")
    pdf = spark.createDataFrame(pings, "city string, service_date date, gps_id long, "
                                       "shape_id string, latitude double, longitude double")
    got = {r.gps_id: (r.seq, r.distance_m)
           for r in mt.snap_to_shape(pdf, mt.shape_vertex_arrays(vdf)).collect()}
    assert len(got) == len(pings)
    for _, _, gid, sid, lat, lon in pings:
        cands = [(_haversine(lat, lon, v[3], v[4]), -v[2]) for v in verts if v[1] == sid]
        best_d, neg_seq = min(cands)
        seq, d = got[gid]
        assert abs(d - best_d) <= 1e-6 * max(best_d, 1.0)
        assert seq == -neg_seq or abs(_haversine(lat, lon, *[(v[3], v[4]) for v in verts
                                                         if v[1] == sid and v[2] == seq][0])
                                      - best_d) <= 1e-9 * max(best_d, 1.0)


def test_stop_events_feed_inference_layout(spark, sf0001):
    from busweave.plans.context import TransitData
    from busweave.plans.matching import MatchingRun
    from busweave.sources.passages import clean_passages
    from busweave.sources.tables import read_table
    events = MatchingRun(spark, sf0001).stop_events
    observed = mt.stop_events_as_passages(events)
    assert observed.schema == clean_passages(read_table(spark, sf0001, "passages")).schema
    d = TransitData(spark, sf0001, observed=observed)
    assert d.passages.count() == observed.count() > 0
    d.candidates.count()
