"""Transfer times, the window share, and distribution summaries against brute force."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from busweave.operators import stats
from busweave.operators import transfers as tr

T = datetime(2019, 4, 1, 8, 0, 0)
TRANSFER_SCHEMA = ("otp_user_trip_id long, otp_itinerary_id int, otp_leg_id int, "
                   "first_boarding timestamp_ntz, second_boarding timestamp_ntz, gap_seconds long")


def _gaps(spark, gaps):
    rows = [(i, 1, 2, T, T + timedelta(seconds=g), g) for i, g in enumerate(gaps)]
    return spark.createDataFrame(rows, TRANSFER_SCHEMA)


def test_transfer_times_skip_walks(spark):
    legs = spark.createDataFrame(
        [(1, 1, 1, "WALK", T), (1, 1, 2, "BUS", T), (1, 1, 3, "WALK", T),
         (1, 1, 4, "BUS", T + timedelta(minutes=30)), (1, 1, 5, "BUS", T + timedelta(minutes=75)),
         (2, 1, 2, "BUS", T)],
        "otp_user_trip_id long, otp_itinerary_id int, otp_leg_id int, otp_mode string, "
        "bt_start_time timestamp_ntz")
    got = sorted((r.otp_leg_id, r.gap_seconds) for r in tr.transfer_times(legs).collect())
    assert got == [(2, 1800), (4, 2700)]


def test_window_share_worked_example(spark):
    kept = tr.plausible_transfers(_gaps(spark, [605, 606, 4200, 4201]))
    assert kept.count() == 3
    r = tr.transfer_window_share(kept).first()
    assert (r.n_over, r.n_within, r.pct_over) == (1, 2, 33.33)
    h = tr.transfer_report(_gaps(spark, [605, 606, 4200, 4201])).first()
    assert (h.n_transfers, h.n_over, h.n_within, h.pct_over) == (3, 1, 2, 33.33)


def test_window_share_empty(spark):
    r = tr.transfer_window_share(_gaps(spark, [100]).filter("gap_seconds > 1000")).first()
    assert (r.n_over, r.n_within, r.pct_over) == (0, 0, None)


def _values(spark, metric, vals):
    return spark.createDataFrame([(metric, float(v)) for v in vals], "metric string, v double")


def _linear_quantile(xs, q):
    xs = sorted(xs)
    pos = q * (len(xs) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


def test_describe_matches_brute_force(spark):
    rnd = random.Random(7)
    xs = [round(rnd.uniform(0, 90), 2) for _ in range(501)] + [5.0, 5.0, 5.0]
    vals = _values(spark, "ride_mins", xs).unionByName(_values(spark, "one", [3.0]))
    got = {r.metric: r for r in stats.describe(vals, ["ride_mins", "one", "empty"]).collect()}
    r = got["ride_mins"]
    assert r["count"] == len(xs)
    assert math.isclose(r.mean, sum(xs) / len(xs), rel_tol=1e-12)
    assert math.isclose(r.std, float(np.std(xs, ddof=1)), rel_tol=1e-9)
    for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        assert math.isclose(r[name], _linear_quantile(xs, q), rel_tol=1e-12)
    assert got["one"].std is None and got["one"].p50 == 3.0
    assert got["empty"]["count"] == 0 and got["empty"].mean is None


def test_histogram_bins(spark):
    xs = [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10]
    h = {r.bin: r["count"] for r in stats.histogram(_values(spark, "m", xs), bins=10).collect()}
    assert h == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1, 8: 1, 9: 1, 10: 3}
    same = stats.histogram(_values(spark, "m", [4, 4]), bins=10).collect()
    assert {r.bin: r["count"] for r in same}[1] == 2 and len(same) == 10


def test_boxplot(spark):
    xs = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    b = stats.boxplot_stats(_values(spark, "m", xs)).first()
    assert (b.q1, b.median, b.q3) == (3.0, 5.0, 7.0)
    assert (b.lower_whisker, b.upper_whisker, b.n_outliers) == (1.0, 8.0, 1)


def test_density_matches_brute_force(spark):
    rnd = random.Random(3)
    xs = [rnd.gauss(30, 8) for _ in range(300)]
    got = sorted((r.i, r.x, r.density) for r in stats.kernel_density(_values(spark, "m", xs)).collect())
    n, s = len(xs), float(np.std(xs, ddof=1))
    h = s * n ** (-0.2)
    lo, hi = min(xs), max(xs)
    grid = np.linspace(lo - (hi - lo) / 2, hi + (hi - lo) / 2, 1000)
    arr = np.array(xs)
    want = [float(np.exp(-0.5 * ((g - arr) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi)))
            for g in grid]
    assert len(got) == 1000
    for (i, x, d), g, w in zip(got, grid, want):
        assert math.isclose(x, g, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(d, w, rel_tol=1e-7, abs_tol=1e-15)
    assert stats.kernel_density(_values(spark, "m", [2, 2, 2])).count() == 0


def test_approx_quantiles_rank_bounds(spark):
    xs = list(range(1, 10001))
    got = {r.q: r.value for r in stats.approx_quantiles(_values(spark, "m", xs),
                                                        [0.25, 0.5, 0.75, 0.9]).collect()}
    for q, v in got.items():
        assert abs(v - q * len(xs)) <= 0.01 * len(xs)
    assert stats.approx_quantiles(_values(spark, "m", []).filter(F.lit(False)), [0.5]).count() == 0
