"""Trip inference: which real buses realise a planned itinerary, and which plan a rider took.

Planned legs (``localize_legs`` output, ``otp_`` columns) are matched to
observed stop passages of the same route: a bus passing the leg's origin
stop near the planned time (departure), then the same bus trip at the
destination stop (arrival).  A fold over each itinerary's legs chains the
earliest catchable buses and times the walks.  Fare-card taps then pin the
first bus, validate the result and pick one itinerary per tap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busweave.functions.codes import normalize_route
from busweave.functions.geo import geodesic_m
from busweave.functions.times import epoch_seconds, minutes_between, seconds_between

LEG_KEY = ["otp_user_trip_id", "otp_itinerary_id", "otp_leg_id"]
ITIN_KEY = ["otp_user_trip_id", "otp_itinerary_id"]

PLANNED_COLUMNS = ["otp_date", "otp_user_trip_id", "otp_itinerary_id", "otp_leg_id",
                   "otp_start_time", "otp_end_time", "otp_mode", "otp_route",
                   "otp_from_stop_id", "otp_to_stop_id", "otp_duration_mins"]

CANDIDATE_COLUMNS = ["otp_user_trip_id", "otp_itinerary_id", "otp_leg_id", "otp_mode",
                     "otp_route", "otp_start_time", "otp_end_time", "otp_duration_mins",
                     "bt_bus_code", "bt_trip_num", "bt_start_time", "bt_end_time",
                     "sched_obs_start_timediff", "sched_obs_end_timediff", "bt_duration_mins"]

CHOSEN_COLUMNS = ["otp_user_trip_id", "otp_itinerary_id", "otp_leg_id", "otp_mode",
                  "bt_bus_code", "bt_trip_num", "bt_start_time", "bt_end_time"]


# ---------------------------------------------------------------- departures

def departures(bus_legs: DataFrame, passages: DataFrame,
               tolerance_minutes: float | None = 90) -> DataFrame:
    """Planned bus legs, every column kept, times every matching bus at the origin stop.

    One row per leg and distinct ``(busCode, tripNum, gps_datetime)`` of a
    passage of the leg's route at its origin stop on its day, with
    ``bt_start_time`` and the absolute gap ``sched_obs_start_timediff`` in
    whole seconds; with a tolerance only gaps strictly below it are kept.

    With a tolerance the join key also carries a time bucket of the
    tolerance's width (each leg probes its own bucket and both neighbours),
    so a busy route and stop is spread over many keys instead of one.
    """
    legs = bus_legs.filter(F.col("otp_route").isNotNull() & F.col("otp_from_stop_id").isNotNull())
    p = (passages.select(F.col("service_date").alias("__day"), F.col("route").alias("__route"),
                         F.col("stopPointId").alias("__stop"),
                         F.col("busCode").alias("bt_bus_code"),
                         F.col("tripNum").alias("bt_trip_num"),
                         F.col("gps_datetime").alias("bt_start_time"))
         .distinct())
    cond = [legs.otp_date == p["__day"], legs.otp_route == p["__route"],
            legs.otp_from_stop_id == p["__stop"]]
    if tolerance_minutes is not None:
        width = int(round(tolerance_minutes * 60))
        p = p.withColumn("__bucket", F.floor(epoch_seconds("bt_start_time") / width))
        own = F.floor(epoch_seconds("otp_start_time") / width)
        legs = legs.withColumn("__bucket", F.explode(F.sequence(own - 1, own + 1)))
        cond.append(legs["__bucket"] == p["__bucket"])
    joined = legs.join(p, cond, "inner")
    diff = F.abs(seconds_between("otp_start_time", "bt_start_time"))
    out = joined.withColumn("sched_obs_start_timediff", diff.cast("long"))
    if tolerance_minutes is not None:
        out = out.filter(F.col("sched_obs_start_timediff") < F.lit(tolerance_minutes * 60))
    return out.drop("__day", "__route", "__stop", "__bucket")


def arrivals(deps: DataFrame, passages: DataFrame) -> DataFrame:
    """Follow each departure to the same bus trip at the leg's destination stop.

    One row per departure and distinct later ``gps_datetime`` of that
    route, bus and trip at ``otp_to_stop_id`` on the same day.
    """
    p = (passages.select(F.col("service_date").alias("__day"), F.col("route").alias("__route"),
                         F.col("busCode").alias("__bus"), F.col("tripNum").alias("__trip"),
                         F.col("stopPointId").alias("__stop"),
                         F.col("gps_datetime").alias("bt_end_time"))
         .distinct())
    cond = [deps.otp_date == p["__day"], deps.otp_route == p["__route"],
            deps.bt_bus_code == p["__bus"], deps.bt_trip_num == p["__trip"],
            deps.otp_to_stop_id == p["__stop"], p.bt_end_time > deps.bt_start_time]
    out = deps.join(p, cond, "inner")
    return out.withColumns({
        "sched_obs_end_timediff": F.abs(seconds_between("otp_end_time", "bt_end_time")).cast("long"),
        "bt_duration_mins": seconds_between("bt_start_time", "bt_end_time") / F.lit(60.0),
    }).drop("__day", "__route", "__bus", "__trip", "__stop")


def leg_candidates(arrs: DataFrame, walk_legs: DataFrame) -> DataFrame:
    """Matched rides of bus legs, plus the walk legs with no bus columns."""
    extra = ["otp_date", "otp_from_stop_id", "otp_to_stop_id"]
    rides = arrs.select(*CANDIDATE_COLUMNS, *extra)
    walks = walk_legs.select(*[c for c in PLANNED_COLUMNS])
    return rides.unionByName(walks, allowMissingColumns=True).select(*CANDIDATE_COLUMNS, *extra)


def nearest_leg_match(candidates: DataFrame) -> DataFrame:
    """Per bus leg the ride closest to schedule: start gap, end gap, then bus, trip, start."""
    best = F.min(F.struct("sched_obs_start_timediff", "sched_obs_end_timediff", "bt_bus_code",
                          "bt_trip_num", "bt_start_time", "bt_end_time")).alias("b")
    return (candidates.filter(F.col("otp_mode") == "BUS").groupBy(*LEG_KEY).agg(best)
            .select(*LEG_KEY, "b.bt_bus_code", "b.bt_trip_num", "b.bt_start_time",
                    "b.bt_end_time", "b.sched_obs_start_timediff", "b.sched_obs_end_timediff"))


# ---------------------------------------------------------------- feasibility fold

_CHOSEN_TYPE = ("struct<otp_leg_id:int, otp_mode:string, bt_bus_code:string, bt_trip_num:int, "
                "bt_start_time:timestamp_ntz, bt_end_time:timestamp_ntz, dur:double>")

# One itinerary's legs, in leg order, folded left to right.  `clock` is the
# end of the last chosen leg (midnight of the first leg's day at the start),
# `n` the legs seen so far.  A leading walk is emitted without times and
# back-dated when leg 2 has a start; without one it stays untimed.
_FOLD = f"""
aggregate(
  legs,
  named_struct('clock', day0, 'n', 0, 'out', cast(array() as array<{_CHOSEN_TYPE}>)),
  (acc, l) -> case
    when l.otp_mode = 'WALK' and acc.n = 0 then named_struct(
      'clock', acc.clock, 'n', 1,
      'out', array(named_struct('otp_leg_id', l.otp_leg_id, 'otp_mode', l.otp_mode,
                                'bt_bus_code', cast(null as string), 'bt_trip_num', cast(null as int),
                                'bt_start_time', cast(null as timestamp_ntz),
                                'bt_end_time', cast(null as timestamp_ntz), 'dur', l.dur)))
    when l.otp_mode = 'WALK' then named_struct(
      'clock', timestampadd(MINUTE, cast(rint(l.dur) as int), acc.clock), 'n', acc.n + 1,
      'out', concat(
        {{lead}}(acc, acc.clock),
        array(named_struct('otp_leg_id', l.otp_leg_id, 'otp_mode', l.otp_mode,
                           'bt_bus_code', cast(null as string), 'bt_trip_num', cast(null as int),
                           'bt_start_time', acc.clock,
                           'bt_end_time', timestampadd(MINUTE, cast(rint(l.dur) as int), acc.clock),
                           'dur', l.dur))))
    else coalesce(
      transform(
        array(array_min(filter(l.cands, c -> c.s > acc.clock))),
        c -> case when c is null then null else named_struct(
          'clock', c.e, 'n', acc.n + 1,
          'out', concat(
            {{lead}}(acc, c.s),
            array(named_struct('otp_leg_id', l.otp_leg_id, 'otp_mode', l.otp_mode,
                               'bt_bus_code', c.b, 'bt_trip_num', c.t,
                               'bt_start_time', c.s, 'bt_end_time', c.e, 'dur', l.dur))))
        end)[0],
      named_struct('clock', acc.clock, 'n', acc.n + 1, 'out', acc.out))
  end,
  acc -> acc.out)
"""

# Back-date a pending leading walk to end at `start` (only while handling leg 2).
_LEAD = """transform(ACC.out, (w, i) -> case
    when l.otp_leg_id = 2 and i = 0 and w.otp_mode = 'WALK' and w.bt_end_time is null then
      named_struct('otp_leg_id', w.otp_leg_id, 'otp_mode', w.otp_mode,
                   'bt_bus_code', w.bt_bus_code, 'bt_trip_num', w.bt_trip_num,
                   'bt_start_time', timestampadd(MINUTE, -cast(rint(w.dur) as int), START),
                   'bt_end_time', START, 'dur', w.dur)
    else w end)"""


def _fold_sql() -> str:
    sql = _FOLD
    # Expand {lead}(ACC, START) macro calls.
    out, i = [], 0
    marker = "{lead}("
    while True:
        j = sql.find(marker, i)
        if j < 0:
            out.append(sql[i:])
            break
        out.append(sql[i:j])
        k = j + len(marker)
        depth, m = 1, k
        while depth:
            depth += {"(": 1, ")": -1}.get(sql[m], 0)
            m += 1
        acc, start = [a.strip() for a in sql[k:m - 1].split(",", 1)]
        out.append("(" + _LEAD.replace("ACC", acc).replace("START", start) + ")")
        i = m
    return "".join(out)


def choose_feasible_legs(candidates: DataFrame) -> DataFrame:
    """Chain the earliest catchable bus leg by leg and time the walks.

    Per itinerary the clock starts at midnight of the first leg's day.  A
    bus leg takes the candidate with the earliest start strictly after the
    clock (ties: earlier end, then bus code, then trip) and the clock moves
    to its end; without one the leg gives no row.  A walk starts at the
    clock and lasts its planned minutes rounded half to even.  A leading
    walk leaves the clock alone and ends when leg 2 starts; if leg 2 finds no
    bus, the walk has no times.

    Candidates are packed per leg, legs per itinerary, and one ``aggregate``
    fold over the sorted legs does the chaining, so only one itinerary's
    options are ever held together.
    """
    cand = F.struct(F.col("bt_start_time").alias("s"), F.col("bt_end_time").alias("e"),
                    F.col("bt_bus_code").alias("b"), F.col("bt_trip_num").alias("t"))
    per_leg = candidates.groupBy(*LEG_KEY).agg(
        F.first("otp_mode").alias("otp_mode"),
        F.min("otp_start_time").alias("otp_start_time"),
        F.first("otp_duration_mins").alias("dur"),
        F.collect_list(F.when(F.col("otp_mode") == "BUS", cand)).alias("cands"),
    )
    leg = F.struct("otp_leg_id", "otp_mode", "dur", "cands")
    per_itin = per_leg.groupBy(*ITIN_KEY).agg(
        F.array_sort(F.collect_list(leg)).alias("legs"),
        F.min_by("otp_start_time", "otp_leg_id").alias("first_start"),
    ).withColumn("day0", F.to_date("first_start").cast("timestamp_ntz"))
    chosen = per_itin.select(*ITIN_KEY, F.inline(F.expr(_fold_sql())))
    return chosen.select(*CHOSEN_COLUMNS)


def complete_itineraries(legs: DataFrame, planned: DataFrame) -> DataFrame:
    """Rows of itineraries whose distinct leg count equals the planned leg count.

    The observed count is a window over the itinerary's rows, so ``legs`` is
    read once and joined once to the planned counts.
    """
    w = Window.partitionBy(*ITIN_KEY)
    have = legs.withColumn("__have", F.size(F.collect_set("otp_leg_id").over(w)))
    want = planned.groupBy(*ITIN_KEY).agg(F.count_distinct("otp_leg_id").alias("__want"))
    out = have.join(want, ITIN_KEY, "inner").filter(F.col("__have") == F.col("__want"))
    return out.drop("__have", "__want")


def feasible_legs(chosen: DataFrame, planned: DataFrame) -> DataFrame:
    """Complete chosen legs joined to their planned columns."""
    complete = complete_itineraries(chosen, planned)
    plan_cols = planned.select(*LEG_KEY, *[c for c in PLANNED_COLUMNS
                                           if c not in LEG_KEY and c != "otp_mode"])
    return complete.join(plan_cols, LEG_KEY, "inner")


# ---------------------------------------------------------------- taps

def restrict_to_boardings(legs: DataFrame, taps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(legs with an on-board tap, on-board taps with a plan)``."""
    tap_ids = taps.select(F.col("o_boarding_id").alias("otp_user_trip_id"))
    kept_legs = legs.join(tap_ids, "otp_user_trip_id", "left_semi")
    leg_ids = legs.select(F.col("otp_user_trip_id").alias("o_boarding_id"))
    kept_taps = taps.join(leg_ids, "o_boarding_id", "left_semi")
    return kept_legs, kept_taps


def first_bus_legs(planned: DataFrame) -> DataFrame:
    """The bus leg with the smallest leg id of each itinerary that has one."""
    first = F.min(F.struct("otp_leg_id", "otp_route", "otp_from_stop_id", "otp_to_stop_id",
                           "otp_start_time", "otp_end_time", "otp_date",
                           "otp_duration_mins")).alias("f")
    return (planned.filter(F.col("otp_mode") == "BUS").groupBy(*ITIN_KEY).agg(first)
            .select(*ITIN_KEY, "f.*"))


def match_boardings(first_legs: DataFrame, taps: DataFrame) -> DataFrame:
    """First bus legs joined to their own tap on id, normalised route and boarding stop."""
    t = taps.select("o_boarding_id", normalize_route("o_route").alias("__route"),
                    "o_busCode", "o_tripNum", "o_boarding_datetime", "o_stopPointId")
    cond = [first_legs.otp_user_trip_id == t.o_boarding_id,
            first_legs.otp_route == t.__route,
            first_legs.otp_from_stop_id == t.o_stopPointId]
    return first_legs.join(t, cond, "inner").drop("o_boarding_id", "__route")


def pin_first_legs(matches: DataFrame, passages: DataFrame,
                   candidates: DataFrame, same_trip: bool = True) -> DataFrame:
    """Replace each matched itinerary's first bus leg by the tapped bus.

    The pinned leg runs from the tap to that day's earliest later passage of the same
    route, bus and trip at the leg's destination stop; without one the whole
    itinerary is dropped.  Trip numbers start anew each day.  With ``same_trip`` off they
    are not compared, for taps and passages that number trips differently.  The itinerary's other legs keep their candidate
    rows.  Returns rows in the shape of ``leg_candidates``.
    """
    p = passages.select(F.col("service_date").alias("__day"), F.col("route").alias("__route"), F.col("busCode").alias("__bus"),
                        F.col("tripNum").alias("__trip"), F.col("stopPointId").alias("__stop"),
                        F.col("gps_datetime").alias("__t"))
    cond = [F.to_date(matches.o_boarding_datetime) == p["__day"], matches.otp_route == p["__route"],
            matches.o_busCode == p["__bus"], matches.otp_to_stop_id == p["__stop"],
            p["__t"] > matches.o_boarding_datetime]
    if same_trip:
        cond.append(matches.o_tripNum == p["__trip"])
    carried = [c for c in matches.columns if c not in LEG_KEY]
    ends = (matches.join(p, cond, "inner").groupBy(*LEG_KEY)
            .agg(F.min("__t").alias("bt_end_time"),
                 *[F.first(c).alias(c) for c in carried]))
    pinned = (ends.select(
        *LEG_KEY,
        F.lit("BUS").alias("otp_mode"),
        "otp_route", "otp_start_time", "otp_end_time", "otp_duration_mins", "otp_date",
        "otp_from_stop_id", "otp_to_stop_id",
        F.col("o_busCode").alias("bt_bus_code"),
        F.col("o_tripNum").alias("bt_trip_num"),
        F.col("o_boarding_datetime").alias("bt_start_time"),
        "bt_end_time",
        F.lit(None).cast("long").alias("sched_obs_start_timediff"),
        F.lit(None).cast("long").alias("sched_obs_end_timediff"),
        (seconds_between("o_boarding_datetime", "bt_end_time") / F.lit(60.0)).alias(
            "bt_duration_mins"),
    ))
    kept = pinned.select(*ITIN_KEY, F.col("otp_leg_id").alias("__pinned_leg"))
    others = (candidates.join(kept, ITIN_KEY, "inner")
              .filter(F.col("otp_leg_id") != F.col("__pinned_leg")).drop("__pinned_leg"))
    return pinned.unionByName(others.select(*pinned.columns))


# ---------------------------------------------------------------- itineraries

def summarize_itineraries(legs: DataFrame) -> DataFrame:
    """One row per itinerary with a bus leg: end stops of its buses, spans and bus count."""
    bus = F.col("otp_mode") == "BUS"
    first = F.min(F.when(bus, F.struct("otp_leg_id", "otp_from_stop_id", "from_stop_lat",
                                        "from_stop_lon"))).alias("f")
    last = F.max(F.when(bus, F.struct("otp_leg_id", "otp_to_stop_id", "to_stop_lat",
                                       "to_stop_lon"))).alias("l")
    agg = legs.groupBy(*ITIN_KEY).agg(
        F.max("date").alias("date"), F.max("card_num").alias("card_num"), first, last,
        F.min("otp_start_time").alias("sch_start_time"),
        F.max("otp_end_time").alias("sch_end_time"),
        F.min("bt_start_time").alias("obs_start_time"),
        F.max("bt_end_time").alias("obs_end_time"),
        F.count_if(bus).cast("int").alias("num_transfers"),
    )
    return agg.filter(F.col("num_transfers") > 0).select(
        "date", "card_num", F.col("otp_user_trip_id").alias("trip_id"), "otp_itinerary_id",
        F.col("f.otp_from_stop_id").alias("from_stop_id"),
        F.col("l.otp_to_stop_id").alias("to_stop_id"),
        F.col("f.from_stop_lat").alias("from_stop_lat"),
        F.col("f.from_stop_lon").alias("from_stop_lon"),
        F.col("l.to_stop_lat").alias("to_stop_lat"),
        F.col("l.to_stop_lon").alias("to_stop_lon"),
        "sch_start_time", "sch_end_time", "obs_start_time", "obs_end_time", "num_transfers")


def _km5(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    return F.round(geodesic_m(lat1, lon1, lat2, lon2) / F.lit(1000.0), 5)


def validation_metrics(summary: DataFrame, taps: DataFrame) -> DataFrame:
    """Compare inferred itineraries with the rider's taps (one tap row per id)."""
    t = taps.select("o_boarding_id", F.col("cardNum").alias("__card"), "o_boarding_datetime",
                    "o_stop_lat", "o_stop_lon", "next_o_boarding_datetime",
                    "next_o_stop_lat", "next_o_stop_lon")
    j = summary.join(t, summary.trip_id == t.o_boarding_id, "inner")
    # The distances come out of a one-row generator: a filter on them (as in
    # valid_itineraries) then stays above it instead of being rewritten into
    # the join condition, which would run the geodesic iteration again.
    dists = F.inline(F.array(F.struct(
        _km5("from_stop_lat", "from_stop_lon", "o_stop_lat", "o_stop_lon").alias("origin_dist"),
        _km5("to_stop_lat", "to_stop_lon", "next_o_stop_lat", "next_o_stop_lon").alias(
            "next_origin_dist"))))
    return j.select(
        "trip_id", "otp_itinerary_id",
        F.coalesce("card_num", "__card").alias("card_num"),
        F.abs(seconds_between("o_boarding_datetime", "obs_start_time")).cast("long").alias(
            "start_diff"),
        F.abs(seconds_between("next_o_boarding_datetime", "obs_end_time")).cast("long").alias(
            "next_start_diff"),
        dists,
        minutes_between("sch_start_time", "sch_end_time").alias("sch_duration_mins"),
        minutes_between("obs_start_time", "obs_end_time").alias("obs_duration_mins"),
    )


def valid_itineraries(metrics: DataFrame, max_ride_mins: float = 120,
                      max_start_diff_s: int = 5_400, max_origin_km: float = 0.1,
                      max_next_origin_km: float = 2.0, allow_missing: bool = True) -> DataFrame:
    """Itineraries consistent with the taps (every limit strict)."""
    def near(col: str, limit: float) -> Column:
        ok = F.col(col) < F.lit(limit)
        return (F.col(col).isNull() | ok) if allow_missing else F.coalesce(ok, F.lit(False))

    dur = F.col("obs_duration_mins")
    keep = (F.coalesce((dur > 0) & (dur < F.lit(max_ride_mins)), F.lit(False))
            & F.coalesce(F.col("start_diff") < F.lit(max_start_diff_s), F.lit(False))
            & near("origin_dist", max_origin_km)
            & near("next_origin_dist", max_next_origin_km))
    return metrics.filter(keep)


def select_inferred_trips(valid: DataFrame) -> DataFrame:
    """Per card and tap, the valid itinerary with the shortest observed ride."""
    best = F.min(F.struct("obs_duration_mins", "otp_itinerary_id", "start_diff")).alias("b")
    return (valid.groupBy("card_num", "trip_id").agg(best)
            .select("card_num", "trip_id", "b.otp_itinerary_id", "b.obs_duration_mins",
                    "b.start_diff"))


def inferred_trip_legs(legs: DataFrame, inferred: DataFrame) -> DataFrame:
    """Legs of the inferred itineraries with the rider's card number."""
    i = inferred.select(F.col("trip_id").alias("otp_user_trip_id"), "otp_itinerary_id",
                        F.col("card_num").alias("__card"))
    out = legs.drop("card_num").join(i, ITIN_KEY, "inner").withColumnRenamed("__card", "card_num")
    return out


def drop_repeated_itineraries(legs: DataFrame) -> DataFrame:
    """Drop an itinerary whole if a leg repeats a leg of an earlier itinerary of the request.

    The leg signature is trip, mode, route, both stops, bus, trip number and
    both observed times, nulls equal; "earlier" is a smaller itinerary id.
    """
    sig = ["otp_user_trip_id", "otp_mode", "otp_route", "otp_from_stop_id", "otp_to_stop_id",
           "bt_bus_code", "bt_trip_num", "bt_start_time", "bt_end_time"]
    # Window partitions treat nulls as equal, as the signature requires.
    first = F.min("otp_itinerary_id").over(Window.partitionBy(*sig))
    repeated = (legs.withColumn("__first", first).filter(F.col("__first") < F.col("otp_itinerary_id"))
                .select(*ITIN_KEY).distinct())
    return legs.join(repeated, ITIN_KEY, "left_anti")


def distinct_observed_legs(candidates: DataFrame) -> DataFrame:
    """One leg candidate per 13-column leg signature (nulls equal)."""
    sig = ["otp_user_trip_id", "otp_itinerary_id", "otp_leg_id", "otp_mode", "otp_route",
           "otp_start_time", "otp_end_time", "bt_bus_code", "bt_trip_num", "bt_start_time",
           "bt_end_time", "sched_obs_start_timediff", "sched_obs_end_timediff"]
    return candidates.select(*sig).distinct()


def itineraries_with_leg_count(legs: DataFrame, n: int = 5) -> DataFrame:
    """Leg and bus counts per itinerary; ``full`` when it has exactly ``n`` legs."""
    return legs.groupBy(*ITIN_KEY).agg(
        F.count_distinct("otp_leg_id").cast("int").alias("n_legs"),
        F.count_distinct(F.when(F.col("otp_mode") == "BUS", F.col("otp_leg_id"))).cast("int")
        .alias("n_bus"),
    ).withColumn("full", F.col("n_legs") == F.lit(n))


def penalty_rank(metrics: DataFrame, summary: DataFrame) -> DataFrame:
    """Rank a tap's validated itineraries by 2 x start gap + ride seconds + 10 x buses."""
    s = summary.select("trip_id", "otp_itinerary_id", "num_transfers")
    j = metrics.join(s, ["trip_id", "otp_itinerary_id"], "inner")
    penalty = (2 * F.col("start_diff") + F.col("obs_duration_mins") * 60
               + 10 * F.col("num_transfers")).cast("double")
    w = Window.partitionBy("card_num", "trip_id").orderBy(
        F.col("penalty").asc_nulls_last(), "otp_itinerary_id")
    return (j.withColumn("penalty", penalty)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("card_num", "trip_id", "otp_itinerary_id", "penalty", "rank"))
