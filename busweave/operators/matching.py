"""Map matching: from GPS pings and route shapes to the time each bus passed each stop.

The stages follow one bus-day at a time:

1. ``build_trajectories`` orders a bus's pings and fixes its route for the day.
2. ``profile_shapes`` measures each route shape; ``candidate_shapes`` pairs
   bus-days with the shapes of their route.
3. ``terminal_visits`` and ``visit_anchors`` find when the bus was at a
   shape's terminals; ``loop_trips`` / ``directional_trips`` cut trips
   between anchors.
4. ``choose_round_shape`` / ``choose_directional_shapes`` keep the shapes
   that explain the day; ``number_trips`` numbers and clips their trips.
5. ``assign_pings_to_trips``, ``snap_to_shape`` and ``classify_pings`` give
   every ping a trip, a nearest shape vertex and a status.
6. ``latest_ping_per_vertex``, ``interpolate_passages`` and
   ``stop_events`` time every vertex and keep those that serve a stop.

Windows are keyed by bus-day (one vehicle's day is physically bounded) or
finer; shape tables are small network tables that Spark broadcasts while
their measured size allows.  The sequential rules run as ``aggregate``
folds over one candidate's anchors, never over raw pings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busweave.functions.geo import haversine_m
from busweave.functions.times import seconds_between
from busweave.operators.numbering import number_rows

BUS_DAY = ["city", "service_date", "bus_code"]
CANDIDATE = BUS_DAY + ["shape_id"]

# Default parameters of the matcher.
VISIT_GAP_S = 600          # a near-terminal ping this long after the previous one opens a visit
TOLERANCE_FACTOR = 0.09    # tolerance = length / (vertices x factor)
PING_COLUMNS = ["latitude", "longitude", "distance_m"]  # carried from a ping to its stop event
GARAGE_LINE = "REC"        # line code of buses running to or from the garage
PRUNE_STRIDE = 16          # every n-th vertex gives the upper bound of the nearest-vertex search


# ---------------------------------------------------------------- trajectories

def build_trajectories(pings: DataFrame, garage_line: str = GARAGE_LINE,
                       ids_follow_bus_and_time: bool = True) -> DataFrame:
    """Each bus-day's pings with a zero-based time index, the day's route and ping count.

    ``bus_route`` is the first line code (by time, then id) that is neither
    null nor the garage code; ``has_shape`` is false for a single ping or
    no route.  All ping columns are kept.

    Ping ids from ``assign_gps_ids`` number each day by bus, then time, so a
    bus-day's ids are consecutive and already in (time, id) order: the index
    is the id minus the bus-day's first id, found by one aggregate.  Pass
    ``ids_follow_bus_and_time=False`` for ids numbered any other way.
    """
    usable = F.col("line_code").isNotNull() & (F.col("line_code") != garage_line)
    days = pings.groupBy(*BUS_DAY).agg(
        F.min(F.when(usable, F.struct("timestamp", "gps_id", "line_code"))).alias("__r"),
        F.count(F.lit(1)).alias("n_pings"), F.min("gps_id").alias("__first_id"))
    days = days.select(*BUS_DAY, F.col("__r.line_code").alias("bus_route"), "n_pings",
                       "__first_id")
    if ids_follow_bus_and_time:
        out = pings.join(days, BUS_DAY, "inner").withColumn(
            "idx", (F.col("gps_id") - F.col("__first_id")).cast("int"))
    else:
        order = [F.col("timestamp").asc(), F.col("gps_id").asc()]
        indexed = number_rows(pings, BUS_DAY, order, [F.date_trunc("hour", "timestamp")], "idx",
                              start=0).withColumn("idx", F.col("idx").cast("int"))
        out = indexed.join(days, BUS_DAY, "inner")
    out = out.drop("__first_id")
    return out.withColumn("has_shape", (F.col("n_pings") > 1) & F.col("bus_route").isNotNull())


# ---------------------------------------------------------------- shapes

def profile_shapes(shape_points: DataFrame, factor: float = TOLERANCE_FACTOR) -> DataFrame:
    """Endpoints, length, largest hop, loop flag and matching tolerance per shape."""
    w = Window.partitionBy("city", "shape_id").orderBy("seq")
    hops = shape_points.withColumn(
        "__hop", haversine_m("lat", "lon", F.lead("lat").over(w), F.lead("lon").over(w)))
    first = F.min(F.struct("seq", "lat", "lon", "route", "route_frequency")).alias("__f")
    last = F.max(F.struct("seq", "lat", "lon", "dist_traveled")).alias("__l")
    agg = hops.groupBy("city", "shape_id").agg(
        first, last, F.count(F.lit(1)).alias("n_vertices"), F.max("__hop").alias("max_hop_m"))
    out = agg.select(
        "city", "shape_id", F.col("__f.route").alias("route"),
        F.col("__f.route_frequency").alias("route_frequency"), "n_vertices",
        F.col("__f.lat").alias("start_lat"), F.col("__f.lon").alias("start_lon"),
        F.col("__l.lat").alias("end_lat"), F.col("__l.lon").alias("end_lon"),
        F.col("__l.dist_traveled").alias("length_m"), "max_hop_m")
    ends = haversine_m("start_lat", "start_lon", "end_lat", "end_lon")
    return out.withColumns({
        "is_round": F.coalesce(ends <= F.col("max_hop_m"), F.lit(False)),
        "tolerance_m": F.floor(F.col("length_m") / (F.col("n_vertices") * F.lit(factor)))
        .cast("long"),
    })


def candidate_shapes(trajectories: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every bus-day with a shape paired with each shape of its route in its city."""
    days = (trajectories.filter("has_shape").select(*BUS_DAY, "bus_route").distinct())
    n = profiles.groupBy("city", "route").agg(F.count(F.lit(1)).alias("n_shapes"))
    p = profiles.join(n, ["city", "route"]).select(
        "city", "shape_id", "route", "is_round", "tolerance_m", "n_shapes")
    j = days.join(p, (days.city == p.city) & (days.bus_route == p.route), "inner")
    return j.select(days.city, "service_date", "bus_code", "shape_id", "route", "is_round",
                    "tolerance_m", "n_shapes")


# ---------------------------------------------------------------- terminals

def terminal_visits(trajectories: DataFrame, profiles: DataFrame,
                    gap_s: int = VISIT_GAP_S, garage_line: str = GARAGE_LINE) -> DataFrame:
    """Pings near a candidate shape's start or end, grouped into terminal visits.

    Garage pings are ignored but keep their index.  Among near pings, ``gap``
    marks the first one and any over ``gap_s`` after the previous near ping;
    a gap ping opens a new visit unless the ping just before it (index - 1)
    was itself a gap ping near the same side.  On a round shape both ends
    count as the start.  Pings join the small shape table on their route,
    so no bus-day is shuffled against its candidates.
    """
    p = profiles.select(F.col("city").alias("__pcity"), "shape_id",
                        F.col("route").alias("__proute"), "start_lat", "start_lon",
                        "end_lat", "end_lon", "is_round", "tolerance_m")
    pings = trajectories.filter(F.col("has_shape") & (
        F.col("line_code").isNull() | (F.col("line_code") != garage_line)))
    j = pings.join(p, (pings.city == p["__pcity"]) & (pings.bus_route == p["__proute"]), "inner")
    d_start = haversine_m("latitude", "longitude", "start_lat", "start_lon")
    d_end = haversine_m("latitude", "longitude", "end_lat", "end_lon")
    near = j.withColumns({"__ds": d_start, "__de": d_end}).withColumn(
        "side", F.when(F.col("__ds") < F.col("tolerance_m"), F.lit("start"))
        .when(F.col("__de") < F.col("tolerance_m"),
              F.when(F.col("is_round"), F.lit("start")).otherwise(F.lit("end"))))
    near = near.filter(F.col("side").isNotNull()).withColumn(
        "distance_m", F.when(F.col("__ds") < F.col("tolerance_m"), F.col("__ds"))
        .otherwise(F.col("__de")))
    w = Window.partitionBy(*CANDIDATE).orderBy("idx")
    prev_ts = F.lag("timestamp").over(w)
    gap = prev_ts.isNull() | (seconds_between(prev_ts, F.col("timestamp")) > F.lit(gap_s))
    flagged = near.withColumn("__gap", gap)
    follows_gap = ((F.lag("idx").over(w) == F.col("idx") - 1) & F.lag("__gap").over(w)
                   & (F.lag("side").over(w) == F.col("side")))
    opens = F.col("__gap") & ~F.coalesce(follows_gap, F.lit(False))
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    out = flagged.withColumn("__open", opens.cast("int")).withColumn(
        "visit", F.sum("__open").over(running).cast("int"))
    return out.select(*CANDIDATE, "gps_id", "idx", "side", "distance_m", "visit")


def visit_anchors(visits: DataFrame) -> DataFrame:
    """Per visit and side, the ping closest to the terminal (ties: smaller index)."""
    best = F.min(F.struct("distance_m", "idx", "gps_id")).alias("b")
    return (visits.groupBy(*CANDIDATE, "visit", "side").agg(best)
            .select(*CANDIDATE, "visit", "side", "b.idx", "b.gps_id", "b.distance_m"))


def _anchor_lists(anchors: DataFrame) -> DataFrame:
    return anchors.groupBy(*CANDIDATE).agg(
        F.array_sort(F.collect_list(F.when(F.col("side") == "start", F.col("idx")))).alias("starts"),
        F.array_sort(F.collect_list(F.when(F.col("side") == "end", F.col("idx")))).alias("ends"))


def loop_trips(anchors: DataFrame) -> DataFrame:
    """Trips between successive anchors of candidates whose anchors all lie on one side.

    With anchors v1 < ... < vn the trips are (v1, v2), (v2 + 1, v3), ...
    """
    lists = _anchor_lists(anchors).filter((F.size("starts") == 0) | (F.size("ends") == 0))
    lists = lists.withColumn("cuts", F.concat("starts", "ends")).filter(F.size("cuts") >= 2)
    trips = lists.select(*CANDIDATE, F.expr("""
        transform(sequence(1, size(cuts) - 1), k -> named_struct(
            'trip_seq', k,
            'first_idx', cuts[k - 1] + case when k > 1 then 1 else 0 end,
            'last_idx', cuts[k],
            'status', 'NO_PROBLEM'))""").alias("t"))
    return trips.select(*CANDIDATE, F.inline("t"))


# Pairing of start and end anchors (one candidate's ascending lists).  `p` is
# the last paired end, `j` the 1-based position of the next unused end.
_PAIRING = """
aggregate(
  starts,
  named_struct('p', -1, 'j', 1, 'first', true,
               'out', cast(array() as array<struct<first_idx:int, last_idx:int, status:string>>)),
  (acc, s) -> case
    when acc.j > size(ends) then acc
    when acc.first or s > acc.p then (
      transform(array(filter(slice(ends, acc.j, size(ends) - acc.j + 1), e -> e <= s)),
        skipped -> named_struct(
          'p', coalesce(try_element_at(ends, acc.j + size(skipped)), acc.p),
          'j', acc.j + size(skipped) + 1,
          'first', false,
          'out', concat(
            acc.out,
            case when acc.first then cast(array() as array<struct<first_idx:int, last_idx:int, status:string>>)
                 else transform(skipped, e -> named_struct('first_idx', acc.p, 'last_idx', e,
                                                          'status', 'TRIP_PROBLEM')) end,
            case when acc.j + size(skipped) <= size(ends)
                 then array(named_struct('first_idx', s,
                                         'last_idx', try_element_at(ends, acc.j + size(skipped)),
                                         'status', 'NO_PROBLEM'))
                 else cast(array() as array<struct<first_idx:int, last_idx:int, status:string>>) end)
        ))[0])
    else named_struct(
      'p', acc.p, 'j', acc.j, 'first', false,
      'out', concat(
        slice(acc.out, 1, size(acc.out) - 1),
        array(named_struct('first_idx', try_element_at(acc.out, -1).first_idx, 'last_idx', s,
                           'status', 'TRIP_PROBLEM'),
              named_struct('first_idx', s + 1, 'last_idx', try_element_at(acc.out, -1).last_idx,
                           'status', 'NO_PROBLEM'))))
  end,
  acc -> acc.out)
"""


def directional_trips(anchors: DataFrame) -> DataFrame:
    """Start and end anchors of one-way candidates paired into trips, broken ones flagged.

    Starts are taken in order while both lists last.  The first start, or
    one after the last paired end ``p``, consumes ends until one lies after
    it and forms a trip with it; each end skipped on the way (except for the
    first start) is a broken trip ``(p, e)``.  A start at or before ``p``
    splits the last trip ``(a, b)`` into broken ``(a, s)`` and ``(s + 1, b)``.
    """
    lists = _anchor_lists(anchors).filter((F.size("starts") > 0) & (F.size("ends") > 0))
    trips = lists.select(*CANDIDATE, F.inline(F.expr(_PAIRING)))
    w = Window.partitionBy(*CANDIDATE).orderBy("first_idx", "last_idx")
    return trips.withColumn("trip_seq", F.row_number().over(w).cast("int")).select(
        *CANDIDATE, "trip_seq", "first_idx", "last_idx", "status")


def shape_trips(anchors: DataFrame) -> DataFrame:
    """Loop and directional trips of every candidate."""
    return loop_trips(anchors).unionByName(directional_trips(anchors))


# ---------------------------------------------------------------- choosing shapes

def _covered_pings(trips: DataFrame) -> DataFrame:
    """Per candidate, how many indexes lie in at least one of its trips (interval union)."""
    w = Window.partitionBy(*CANDIDATE).orderBy("first_idx", "last_idx").rowsBetween(
        Window.unboundedPreceding, -1)
    reach = F.max("last_idx").over(w)
    start = F.greatest(F.col("first_idx"), F.coalesce(reach + 1, F.col("first_idx")))
    part = F.greatest(F.lit(0), F.col("last_idx") - start + 1)
    return (trips.withColumn("__part", part).groupBy(*CANDIDATE)
            .agg(F.sum("__part").alias("n_pings"),
                 F.min(F.struct("first_idx", "last_idx")).alias("__first"),
                 F.count(F.lit(1)).alias("n_trips")))


def choose_round_shape(candidates: DataFrame, trips: DataFrame) -> DataFrame:
    """On bus-days with two or more candidates including a loop, the one best shape.

    Among candidates with a trip: earliest first trip, then most pings
    covered by its trips, then the smaller shape id.
    """
    days = (candidates.groupBy(*BUS_DAY)
            .agg(F.count(F.lit(1)).alias("__n"), F.max(F.col("is_round").cast("int")).alias("__r"))
            .filter((F.col("__n") >= 2) & (F.col("__r") == 1)).select(*BUS_DAY))
    cov = _covered_pings(trips).join(days, BUS_DAY, "left_semi")
    best = F.min(F.struct(F.col("__first.first_idx").alias("first_idx"),
                          (-F.col("n_pings")).alias("__neg"), "shape_id",
                          "n_pings")).alias("b")
    return (cov.groupBy(*BUS_DAY).agg(best)
            .select(*BUS_DAY, "b.shape_id", "b.first_idx",
                    F.col("b.n_pings").cast("long").alias("n_pings")))


def _ordered_candidates(candidates: DataFrame, trips: DataFrame) -> DataFrame:
    """Candidates with their first trip, trip count and position in the shape order."""
    cov = _covered_pings(trips)
    c = candidates.join(cov, CANDIDATE, "left")
    w = Window.partitionBy(*BUS_DAY).orderBy(
        F.col("__first.first_idx").asc_nulls_first(), "shape_id")
    return c.withColumns({"__pos": F.row_number().over(w),
                          "n_trips": F.coalesce("n_trips", F.lit(0))})


def choose_directional_shapes(candidates: DataFrame, trips: DataFrame,
                              profiles: DataFrame) -> DataFrame:
    """Kept shapes of every bus-day, with role 'main', 'return' or 'all'.

    On bus-days with more than two candidates, none round: of the two
    earliest shapes with at least two trips keep the one whose first trip is
    longer (a tie keeps the second), and add the first shape in order whose
    ends mirror it within that shape's largest hop.  Bus-days where neither
    this rule nor the loop rule of ``choose_round_shape`` applies keep every
    candidate ('all'); bus-days of the loop rule are left to that rule.
    """
    days = (candidates.groupBy(*BUS_DAY)
            .agg(F.count(F.lit(1)).alias("__n"), F.max(F.col("is_round").cast("int")).alias("__r")))
    round_days = days.filter((F.col("__n") >= 2) & (F.col("__r") == 1)).select(*BUS_DAY)
    candidates = candidates.join(round_days, BUS_DAY, "left_anti")
    oc = _ordered_candidates(candidates, trips)
    rule_days = days.filter((F.col("__n") > 2) & (F.col("__r") == 0)).select(*BUS_DAY)
    two = oc.join(rule_days, BUS_DAY, "left_semi").filter(F.col("n_trips") >= 2)
    w = Window.partitionBy(*BUS_DAY).orderBy("__pos")
    two = two.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") <= 2)
    length = F.col("__first.last_idx") - F.col("__first.first_idx")
    pick = two.groupBy(*BUS_DAY).agg(
        F.count(F.lit(1)).alias("__k"),
        F.min_by(F.struct(length.alias("len"), "shape_id"), "__rank").alias("__s1"),
        F.max_by(F.struct(length.alias("len"), "shape_id"), "__rank").alias("__s2"))
    # Longer first trip wins; a tie goes to the second shape.
    main_id = F.when(F.col("__s1.len") > F.col("__s2.len"), F.col("__s1.shape_id")) \
        .otherwise(F.col("__s2.shape_id"))
    mains = pick.filter(F.col("__k") == 2).select(*BUS_DAY, main_id.alias("main_id"))
    prof = profiles.select("city", "shape_id", "start_lat", "start_lon", "end_lat", "end_lon",
                           "max_hop_m")
    mp = prof.select(F.col("city").alias("__mc"), F.col("shape_id").alias("__ms"),
                     F.col("start_lat").alias("__msl"), F.col("start_lon").alias("__mso"),
                     F.col("end_lat").alias("__mel"), F.col("end_lon").alias("__meo"))
    mains = mains.join(mp, (mains.city == mp["__mc"]) & (mains.main_id == mp["__ms"])).drop(
        "__mc", "__ms")
    others = oc.join(prof, ["city", "shape_id"]).select(
        *BUS_DAY, F.col("shape_id").alias("__oid"), "__pos", "start_lat", "start_lon",
        "end_lat", "end_lon", "max_hop_m")
    pairs = mains.join(others, BUS_DAY).filter(F.col("__oid") != F.col("main_id"))
    mirror = ((haversine_m("start_lat", "start_lon", "__mel", "__meo") < F.col("max_hop_m"))
              & (haversine_m("end_lat", "end_lon", "__msl", "__mso") < F.col("max_hop_m")))
    returns = (pairs.filter(mirror).groupBy(*BUS_DAY)
               .agg(F.min_by("__oid", "__pos").alias("return_id")))
    kept = mains.select(*BUS_DAY, "main_id").join(returns, BUS_DAY, "left")
    main_rows = kept.select(*BUS_DAY, F.col("main_id").alias("shape_id"), F.lit("main").alias("role"))
    return_rows = kept.filter(F.col("return_id").isNotNull()).select(
        *BUS_DAY, F.col("return_id").alias("shape_id"), F.lit("return").alias("role"))
    rest = candidates.join(mains.select(*BUS_DAY), BUS_DAY, "left_anti").select(
        *BUS_DAY, "shape_id", F.lit("all").alias("role"))
    return main_rows.unionByName(return_rows).unionByName(rest)


def kept_shapes(candidates: DataFrame, trips: DataFrame, profiles: DataFrame) -> DataFrame:
    """The shapes each bus-day keeps, with their processing order ``shape_pos``.

    The loop rule replaces all candidates by its one shape; the directional
    rule keeps main then return; otherwise every candidate is kept in shape
    order (first trip's start, trip-less shapes first, then shape id).
    """
    oc = _ordered_candidates(candidates, trips).select(*CANDIDATE, "__pos")
    round_pick = choose_round_shape(candidates, trips).select(
        *BUS_DAY, "shape_id", F.lit(1).alias("shape_pos"))
    directional = choose_directional_shapes(candidates, trips, profiles)
    ordered = directional.join(oc, CANDIDATE).withColumn(
        "shape_pos", F.when(F.col("role") == "main", F.lit(1))
        .when(F.col("role") == "return", F.lit(2)).otherwise(F.col("__pos")))
    return round_pick.unionByName(ordered.select(*BUS_DAY, "shape_id", "shape_pos"))


# ---------------------------------------------------------------- trip numbers

def number_trips(trips: DataFrame, kept: DataFrame) -> DataFrame:
    """Trip segments of each bus-day; an outbound trip and the return after it share a number.

    All trips on kept shapes are put in the order in which they began.  Each
    starts after everything before it has ended, and one that has nothing left
    by then is dropped, so segments never overlap.  A bus works through its
    shapes in ``shape_pos`` order: the number goes up whenever a trip does not
    continue on a later shape than the trip before it.
    """
    order = [F.col("first_idx"), F.col("shape_pos"), F.col("shape_id"), F.col("last_idx")]
    day = Window.partitionBy(*BUS_DAY).orderBy(*order)
    ended = F.max("last_idx").over(day.rowsBetween(Window.unboundedPreceding, -1))
    free = trips.join(kept, CANDIDATE, "inner").withColumn("__ended", ended)
    free = free.withColumn("first_idx", F.greatest(F.col("first_idx"), F.col("__ended") + 1)).filter(
        F.col("first_idx") < F.col("last_idx"))
    continues = F.col("shape_pos") > F.lag("shape_pos").over(day)
    new_round = F.when(continues, F.lit(0)).otherwise(F.lit(1))
    return (free.withColumn("__new", new_round)
            .withColumn("trip_num", F.sum("__new").over(day).cast("int"))
            .select(*BUS_DAY, "trip_num", "shape_id", "first_idx", "last_idx", "status"))


# ---------------------------------------------------------------- pings

def assign_pings_to_trips(trajectories: DataFrame, segments: DataFrame) -> DataFrame:
    """Every ping with the segment covering its index (the later-starting one wins).

    Bus-days without segments give trip -1 and ``NO_SHAPE``; pings of other
    bus-days that no segment covers give a null trip and ``OUTLIER_POINT``.
    A left range join on the bus-day is followed by windows over the
    bus-day, so pings keep their bus-day partitioning (no shuffle back).
    """
    s = segments.select(*[F.col(c).alias(f"__s_{c}") for c in BUS_DAY],
                        F.col("trip_num").alias("__trip"), F.col("shape_id").alias("__shape"),
                        F.col("first_idx").alias("__first"), F.col("last_idx").alias("__last"),
                        F.col("status").alias("__status"))
    cond = ([trajectories[c] == s[f"__s_{c}"] for c in BUS_DAY]
            + [trajectories.idx >= s["__first"], trajectories.idx <= s["__last"]])
    j = trajectories.join(s, cond, "left").drop(*[f"__s_{c}" for c in BUS_DAY])
    # The later-starting segment wins; equal starts fall to the larger trip
    # number, then a segment with a shape over a shapeless one.
    per_ping = Window.partitionBy(*BUS_DAY, "gps_id").orderBy(
        F.col("__first").desc_nulls_last(), F.col("__trip").desc_nulls_last(),
        F.col("__shape").desc_nulls_last(), F.col("__status").desc_nulls_last())
    # Segment indexes come from the bus-day's own pings, so a bus-day has a
    # segment exactly when one of its pings is covered.
    per_day = Window.partitionBy(*BUS_DAY)
    picked = (j.withColumn("__rn", F.row_number().over(per_ping)).filter(F.col("__rn") == 1)
              .withColumn("__has", F.max(F.col("__first").isNotNull()).over(per_day)))
    has = F.col("__has")
    return picked.withColumns({
        "trip_num": F.when(~has, F.lit(-1)).otherwise(F.col("__trip")),
        "shape_id": F.col("__shape"),
        "segment_status": F.when(~has, F.lit("NO_SHAPE"))
        .otherwise(F.coalesce(F.col("__status"), F.lit("OUTLIER_POINT"))),
    }).drop("__rn", "__has", "__trip", "__shape", "__first", "__last", "__status")


def shape_vertex_arrays(shape_points: DataFrame) -> DataFrame:
    """One row per shape with its vertices as an array (a polyline, bounded in size).

    Each vertex carries its latitude in radians and that latitude's cosine,
    so the nearest-vertex search does not recompute them per ping.
    """
    v = F.struct("seq", "lat", "lon", "dist_traveled", F.radians("lat").alias("phi"),
                 F.cos(F.radians("lat")).alias("cos_phi"), F.radians("lon").alias("lmb"))
    return shape_points.groupBy("city", "shape_id").agg(F.collect_list(v).alias("vertices"))


def _with_nearest_vertex(pings: DataFrame, vertex_arrays: DataFrame) -> DataFrame:
    """Pings with a shape, plus ``__n``: their nearest vertex and its distance.

    Vertices are ranked by the haversine term ``a = sin^2(dphi/2) +
    cos(phi1) cos(phi2) sin^2(dlambda/2)``; the distance ``2R asin(sqrt(a))``
    is strictly increasing in ``a``, so the ranking (and its ties) is the
    ranking by distance, and the full distance is computed for the winner only.
    """
    j = pings.join(vertex_arrays, ["city", "shape_id"], "inner").withColumns({
        "__phi": F.radians("latitude"), "__cos": F.cos(F.radians("latitude")),
        "__lmb": F.radians("longitude")})

    def term(v):
        return (F.pow(F.sin((v["phi"] - F.col("__phi")) / 2), 2)
                + F.col("__cos") * v["cos_phi"] * F.pow(F.sin((v["lmb"] - F.col("__lmb")) / 2), 2))

    # Exact pruning: U, the smallest term over every 16th vertex, bounds the
    # nearest vertex's term from above; since sin(x) >= 2x/pi on [0, pi/2],
    # (dphi/pi)^2 and cos(phi1) cos(phi2) (dlambda/pi)^2 bound each vertex's
    # term from below.  A vertex whose lower bound exceeds U cannot be the
    # nearest (nor tie with it), so only the others are ranked exactly.
    upper = F.array_min(F.transform(
        F.filter("vertices", lambda v, i: i % PRUNE_STRIDE == 0), term))
    pi = F.lit(3.141592653589793)

    def may_win(v):
        dlmb = F.abs(v["lmb"] - F.col("__lmb"))
        dlmb = F.least(dlmb, 2 * pi - dlmb)
        return ((F.pow((v["phi"] - F.col("__phi")) / pi, 2) <= F.col("__u"))
                & (F.col("__cos") * v["cos_phi"] * F.pow(dlmb / pi, 2) <= F.col("__u")))

    near = F.array_min(F.transform(F.filter("vertices", may_win), lambda v: F.struct(
        term(v).alias("a"), (-v["seq"]).alias("neg_seq"), v["seq"].alias("seq"),
        v["lat"].alias("lat"), v["lon"].alias("lon"), v["dist_traveled"].alias("dist_traveled"))))
    return (j.withColumn("__u", upper).withColumn("__n", near)
            .drop("vertices", "__phi", "__cos", "__lmb", "__u")
            .withColumn("__d", haversine_m("latitude", "longitude", F.col("__n.lat"),
                                           F.col("__n.lon"))))


def snap_to_shape(assigned: DataFrame, vertex_arrays: DataFrame) -> DataFrame:
    """The nearest vertex of the ping's trip shape; on equal distance the later vertex."""
    out = _with_nearest_vertex(assigned.filter(F.col("shape_id").isNotNull()), vertex_arrays)
    return out.select(
        "city", "service_date", "gps_id", "shape_id", F.col("__n.seq").alias("seq"),
        F.col("__n.lat").alias("vertex_lat"), F.col("__n.lon").alias("vertex_lon"),
        F.col("__n.dist_traveled").alias("dist_traveled"), F.col("__d").alias("distance_m"))


def classify_pings(assigned: DataFrame, vertex_arrays: DataFrame, profiles: DataFrame) -> DataFrame:
    """Matching status per ping: no shape, outlier, broken trip, far from the shape, or good.

    Pings with a shape are snapped in place (a broadcast lookup of the shape's
    vertices), then rejoined with the shapeless ones by a union, so no ping is
    shuffled to meet its own snap.
    """
    shaped = _with_nearest_vertex(assigned.filter(F.col("shape_id").isNotNull()), vertex_arrays)
    shaped = shaped.select(*assigned.columns, F.col("__n.seq").alias("seq"),
                           F.col("__d").alias("distance_m"),
                           F.col("__n.lat").alias("vertex_lat"),
                           F.col("__n.lon").alias("vertex_lon"),
                           F.col("__n.dist_traveled").alias("dist_traveled"))
    shapeless = assigned.filter(F.col("shape_id").isNull()).select(
        *assigned.columns, *[F.lit(None).cast(t).alias(c) for c, t in (
            ("seq", "long"), ("distance_m", "double"), ("vertex_lat", "double"),
            ("vertex_lon", "double"), ("dist_traveled", "double"))])
    tol = profiles.select(F.col("city").alias("__tcity"), F.col("shape_id").alias("__tshape"),
                          "tolerance_m")
    both = shaped.unionByName(shapeless)
    j = both.join(tol, (both.city == tol["__tcity"]) & (both.shape_id == tol["__tshape"]),
                  "left").drop("__tcity", "__tshape")
    status = F.col("segment_status")
    problem = (F.when(status == "NO_SHAPE", F.lit("NO_SHAPE"))
               .when(F.col("shape_id").isNull(), F.lit("OUTLIER_POINT"))
               .when(status == "TRIP_PROBLEM", F.lit("TRIP_PROBLEM"))
               .when(F.col("distance_m") > F.col("tolerance_m"), F.lit("OUTLIER_POINT"))
               .otherwise(F.lit("NO_PROBLEM")))
    return j.withColumn("problem", problem)


def latest_ping_per_vertex(classified: DataFrame) -> DataFrame:
    """Per bus trip and shape vertex, the ping with the latest time (ties: larger id).

    The ping's position and distance come along, so no later stage looks pings up again.
    """
    c = classified.filter(F.col("shape_id").isNotNull())
    last = F.max(F.struct("timestamp", "gps_id", "problem", *PING_COLUMNS)).alias("l")
    return (c.groupBy(*BUS_DAY, "trip_num", "shape_id", "seq").agg(last)
            .select(*BUS_DAY, "trip_num", "shape_id", "seq", "l.gps_id", "l.timestamp",
                    "l.problem", *[f"l.{name}" for name in PING_COLUMNS]))


def interpolate_passages(latest: DataFrame, shape_points: DataFrame,
                         wanted: DataFrame | None = None) -> DataFrame:
    """Passage time of every vertex of each bus trip's shape, linear in distance.

    Between observed vertices ``(d0, t0)`` and ``(d1, t1)`` a vertex at ``d``
    gets ``t0 + (d - d0) (t1 - t0) / (d1 - d0)``, truncated to milliseconds
    then floored to seconds (``t0`` when ``d1 = d0``).  Vertices before the
    first or after the last observation, or without a distance, get none.
    Windows run over one trip's vertices of one shape.

    ``wanted`` (``city, shape_id, seq``) limits the unobserved vertices that
    are timed, e.g. to the stop vertices: a vertex's time depends only on the
    nearest observed vertices before and after it, which are always kept,
    so the wanted vertices get the same times as in the full grid.  Columns of
    the observing ping that ``latest`` carries are kept; they are null elsewhere.
    """
    trip = ["city", "service_date", "bus_code", "trip_num", "shape_id"]
    trips = latest.select(*trip).distinct()
    verts = shape_points.select("city", "shape_id", "seq", "dist_traveled")
    if wanted is None:
        grid = trips.join(verts, ["city", "shape_id"], "inner")
    else:
        keep = verts.join(wanted.select("city", "shape_id", "seq").distinct(),
                          ["city", "shape_id", "seq"], "left_semi")
        seen = latest.select(*trip, "seq").join(verts, ["city", "shape_id", "seq"], "inner")
        grid = trips.join(keep, ["city", "shape_id"], "inner").unionByName(seen).distinct()
    carried = [c for c in ["problem", *PING_COLUMNS] if c in latest.columns]
    obs = latest.select(*trip, "seq", "gps_id", F.col("timestamp").alias("__t"), *carried)
    g = grid.join(obs, trip + ["seq"], "left")
    ms = F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                          F.col("__t"))
    g = g.withColumns({"__ms": ms, "observed": F.col("__t").isNotNull()})
    w = Window.partitionBy(*trip).orderBy("seq")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    anchor = F.struct(F.col("dist_traveled").alias("d"), F.col("__ms").alias("t"))
    obs_anchor = F.when(F.col("observed"), anchor)
    g = g.withColumns({"__a": F.last(obs_anchor, ignorenulls=True).over(before),
                       "__b": F.first(obs_anchor, ignorenulls=True).over(after)})
    d, d0, d1 = F.col("dist_traveled"), F.col("__a.d"), F.col("__b.d")
    t0, t1 = F.col("__a.t"), F.col("__b.t")
    frac_ms = F.when(d1 == d0, t0.cast("double")).otherwise(
        t0.cast("double") + (d - d0) * (t1 - t0).cast("double") / (d1 - d0))
    total_ms = frac_ms.cast("long")
    secs = F.floor(total_ms / F.lit(1000)).cast("long")
    between = F.timestamp_add("SECOND", secs,
                              F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    passage = F.when(F.col("observed"), F.col("__t")).when(
        d.isNotNull() & F.col("__a").isNotNull() & F.col("__b").isNotNull(), between)
    return g.withColumn("passage_time", passage).select(
        *trip, "seq", "dist_traveled", "gps_id", "passage_time", "observed", *carried)


def stop_events(passages: DataFrame, stop_map: DataFrame, shape_points: DataFrame,
                profiles: DataFrame) -> DataFrame:
    """Interpolated vertices that serve a stop, in the matcher's stop-event layout.

    ``passages`` carry what is known of the observing ping, so only small
    network tables are joined here.
    """
    m = stop_map.select("city", "shape_id", F.col("shape_pt_sequence").alias("seq"), "stop_id")
    v = shape_points.select("city", "shape_id", "seq", F.col("lat").alias("shapeLat"),
                            F.col("lon").alias("shapeLon"))
    prof = profiles.select("city", "shape_id", "route", F.col("route_frequency").alias(
        "routeFrequency"))
    j = (passages.join(m, ["city", "shape_id", "seq"], "inner")
         .join(v, ["city", "shape_id", "seq"], "left").join(prof, ["city", "shape_id"], "left"))
    obs = F.col("observed")
    return j.select(
        "city", "service_date", "route", F.col("trip_num").alias("tripNum"),
        F.col("shape_id").alias("shapeId"), "routeFrequency",
        F.col("seq").alias("shapeSequence"), "shapeLat", "shapeLon",
        F.col("dist_traveled").alias("distanceTraveledShape"), F.col("bus_code").alias("busCode"),
        F.col("gps_id").alias("gpsPointId"),
        F.col("latitude").alias("gpsLat"), F.col("longitude").alias("gpsLon"),
        F.col("distance_m").alias("distanceToShapePoint"),
        F.col("passage_time").alias("gps_datetime"), F.col("stop_id").alias("stopPointId"),
        F.when(obs, F.col("problem")).otherwise(F.lit("BETWEEN")).alias("problem"))


def stop_events_as_passages(events: DataFrame) -> DataFrame:
    """Timed stop events in the passage layout the inference stage reads.

    This lets trip inference run directly on this matcher's output instead
    of stored passage files: the columns and types equal those of
    ``sources.passages.clean_passages``.
    """
    return (events.filter(F.col("gps_datetime").isNotNull())
            .select("service_date", "route", "tripNum", "shapeId", "shapeSequence", "busCode",
                    "gpsPointId", "stopPointId", "gps_datetime", "problem").distinct())
