"""Distances between coordinates as Spark column expressions.

Both functions return a Column, so they stay inside whole-stage code
generation (haversine) or Spark's higher-order functions (the ellipsoid),
with no Python in the per-row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6_371_000.0

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6_378_137.0
WGS84_F = 1.0 / 298.257223563
WGS84_B = (1.0 - WGS84_F) * WGS84_A

# Fixed number of Vincenty iterations; city-scale distances converge in
# three or four, so eight leaves the result at machine precision.
VINCENTY_ITERATIONS = 8


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def haversine_m(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Clamp rounding noise above 1 without swallowing nulls (least() skips them).
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))


def _let(value: Column, body) -> Column:
    """Bind ``value`` to a lambda variable so ``body`` can reuse it cheaply."""
    return F.transform(F.array(value), body)[0]


def geodesic_m(lat1, lon1, lat2, lon2) -> Column:
    """Shortest distance in metres on the WGS-84 ellipsoid (Vincenty inverse).

    The iteration on the auxiliary longitude is a fixed-length
    ``aggregate`` fold, so the whole computation is one JVM expression.
    Coincident points give 0.
    """
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    big_l = F.radians(_c(lon2) - _c(lon1))
    u1 = F.atan(F.lit(1.0 - f) * F.tan(F.radians(_c(lat1))))
    u2 = F.atan(F.lit(1.0 - f) * F.tan(F.radians(_c(lat2))))

    def geometry(lam: Column, t) -> Column:
        # t holds sin/cos of the reduced latitudes and the longitude gap.
        def with_trig(g):
            sin_s = F.sqrt(
                F.pow(t.cu2 * g.sl, 2) + F.pow(t.cu1 * t.su2 - t.su1 * t.cu2 * g.cl, 2)
            )
            cos_s = t.su1 * t.su2 + t.cu1 * t.cu2 * g.cl

            def with_sigma(s):
                sin_a = F.when(s.sin_s == 0, F.lit(0.0)).otherwise(
                    t.cu1 * t.cu2 * g.sl / s.sin_s
                )

                def with_alpha(al):
                    cos2_a = 1 - al.sin_a * al.sin_a
                    c2sm = F.when(cos2_a == 0, F.lit(0.0)).otherwise(
                        s.cos_s - 2 * t.su1 * t.su2 / cos2_a
                    )
                    cc = F.lit(f / 16) * cos2_a * (4 + F.lit(f) * (4 - 3 * cos2_a))
                    new_lam = t.big_l + (1 - cc) * F.lit(f) * al.sin_a * (
                        s.sigma
                        + cc * s.sin_s * (c2sm + cc * s.cos_s * (-1 + 2 * c2sm * c2sm))
                    )
                    return F.struct(
                        new_lam.alias("lam"),
                        s.sin_s.alias("sin_s"),
                        s.cos_s.alias("cos_s"),
                        s.sigma.alias("sigma"),
                        cos2_a.alias("cos2_a"),
                        c2sm.alias("c2sm"),
                    )

                return _let(F.struct(sin_a.alias("sin_a")), with_alpha)

            return _let(
                F.struct(
                    sin_s.alias("sin_s"),
                    cos_s.alias("cos_s"),
                    F.atan2(sin_s, cos_s).alias("sigma"),
                ),
                with_sigma,
            )

        return _let(F.struct(F.sin(lam).alias("sl"), F.cos(lam).alias("cl")), with_trig)

    def solve(t):
        init = F.struct(
            t.big_l.alias("lam"),
            F.lit(0.0).alias("sin_s"),
            F.lit(1.0).alias("cos_s"),
            F.lit(0.0).alias("sigma"),
            F.lit(1.0).alias("cos2_a"),
            F.lit(0.0).alias("c2sm"),
        )
        steps = F.sequence(F.lit(1), F.lit(VINCENTY_ITERATIONS))
        fold = F.aggregate(steps, init, lambda acc, _i: geometry(acc.lam, t))

        def distance(r):
            u_sq = r.cos2_a * F.lit((a * a - b * b) / (b * b))
            big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
            big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
            d_sigma = big_b * r.sin_s * (
                r.c2sm
                + big_b
                / 4
                * (
                    r.cos_s * (-1 + 2 * r.c2sm * r.c2sm)
                    - big_b / 6 * r.c2sm * (-3 + 4 * r.sin_s * r.sin_s) * (-3 + 4 * r.c2sm * r.c2sm)
                )
            )
            return F.when(r.sin_s == 0, F.lit(0.0)).otherwise(
                F.lit(b) * big_a * (r.sigma - d_sigma)
            )

        return _let(fold, distance)

    trig = F.struct(
        F.sin(u1).alias("su1"),
        F.cos(u1).alias("cu1"),
        F.sin(u2).alias("su2"),
        F.cos(u2).alias("cu2"),
        big_l.alias("big_l"),
    )
    any_null = _c(lat1).isNull() | _c(lon1).isNull() | _c(lat2).isNull() | _c(lon2).isNull()
    return F.when(any_null, F.lit(None).cast("double")).otherwise(_let(trig, solve))
