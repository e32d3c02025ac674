"""Distribution summaries of durations: exact statistics, histograms, box plots,
kernel densities and mergeable approximate sketches.

Exact order statistics are computed from per-value counts: values are
counted per ``(metric, value)`` with map-side combining, and only those
count rows (bounded by the values' resolution, e.g. whole seconds) are
ranked together, never the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(values: DataFrame) -> DataFrame:
    """``(metric, v, c)``: how often each non-null value occurs per metric."""
    return (values.filter(F.col("v").isNotNull() & ~F.isnan("v"))
            .groupBy("metric", "v").agg(F.count(F.lit(1)).alias("c")))


def _ranked(counts: DataFrame) -> DataFrame:
    """Counts with the 0-based rank range ``[lo, hi]`` each value occupies."""
    w = Window.partitionBy("metric").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    hi = F.sum("c").over(w) - 1
    return counts.withColumn("hi", hi).withColumn("lo", F.col("hi") - F.col("c") + 1)


def _value_at(rank: Column) -> Column:
    """Aggregate: the value at 0-based ``rank`` over ranked count rows."""
    return F.min(F.when(F.col("hi") >= rank, F.col("v")))


def exact_quantiles(counts: DataFrame, qs: dict[str, float]) -> DataFrame:
    """Per metric, linear-interpolated quantiles at position ``q * (n - 1)``.

    Returns ``metric, n`` and one column per name in ``qs``.
    """
    totals = counts.groupBy("metric").agg(F.sum("c").alias("n"))
    ranked = _ranked(counts).join(totals, "metric")
    aggs = []
    for name, q in qs.items():
        pos = F.lit(q) * (F.col("n") - 1)
        lo_r, hi_r = F.floor(pos), F.ceil(pos)
        aggs += [_value_at(lo_r).alias(f"__{name}_lo"), _value_at(hi_r).alias(f"__{name}_hi"),
                 F.first(pos - lo_r).alias(f"__{name}_f")]
    agg = ranked.groupBy("metric").agg(F.first("n").alias("n"), *aggs)
    return agg.select("metric", "n", *[
        (F.col(f"__{k}_lo") + (F.col(f"__{k}_hi") - F.col(f"__{k}_lo")) * F.col(f"__{k}_f"))
        .alias(k) for k in qs])


def describe(values: DataFrame, metrics: list[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per metric.

    ``values`` holds ``(metric, v)``; every name in ``metrics`` gets a row,
    with count 0 and null statistics when it has no values.
    """
    counts = value_counts(values)
    moments = counts.groupBy("metric").agg(
        F.sum("c").alias("count"),
        (F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("mean"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    std = (values.filter(F.col("v").isNotNull() & ~F.isnan("v")).groupBy("metric")
           .agg(F.stddev_samp("v").alias("std")))
    quart = exact_quantiles(counts, {"p25": 0.25, "p50": 0.5, "p75": 0.75}).drop("n")
    names = values.sparkSession.createDataFrame([(m, i) for i, m in enumerate(metrics)],
                                                "metric string, __order int")
    out = (names.join(moments, "metric", "left").join(std, "metric", "left")
           .join(quart, "metric", "left"))
    return out.select(
        "metric", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std",
        "min", "p25", "p50", "p75", "max")


def histogram(values: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width bin counts per metric over ``[min, max]``, empty bins included.

    Bin ``b`` holds ``lower <= v < upper``; the maximum goes in the last bin;
    with ``min = max`` every value is in bin 1.
    """
    counts = value_counts(values)
    bounds = counts.groupBy("metric").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    # One bounds row per metric: a fixed, tiny table.
    j = counts.join(F.broadcast(bounds), "metric")
    raw_bin = F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    per_bin = j.groupBy("metric", b.alias("bin")).agg(F.sum("c").alias("count"))
    grid = bounds.select("metric", "lo", "hi",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(per_bin, ["metric", "bin"], "left")
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return out.select(
        "metric", F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        (F.col("lo") + F.col("bin") * w).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def boxplot_stats(values: DataFrame) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers (as data values) and the outlier count per metric."""
    counts = value_counts(values)
    q = exact_quantiles(counts, {"q1": 0.25, "median": 0.5, "q3": 0.75}).withColumn(
        "iqr", F.col("q3") - F.col("q1"))
    j = counts.join(F.broadcast(q), "metric")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = j.groupBy("metric").agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"))
    k = counts.join(F.broadcast(whiskers), "metric")
    outliers = k.groupBy("metric").agg(F.sum(F.when(
        (F.col("v") < F.col("lower_whisker")) | (F.col("v") > F.col("upper_whisker")),
        F.col("c")).otherwise(0)).cast("long").alias("n_outliers"))
    return (q.join(whiskers, "metric").join(outliers, "metric")
            .select("metric", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                    "n_outliers"))


# exp(-z^2 / 2) underflows to exactly 0.0 in double precision beyond |z| ~ 38.6,
# so kernel terms further than this many bandwidths away are exactly zero.
_KERNEL_REACH = 40.0


def kernel_density(values: DataFrame, grid_points: int = 1000) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on a fixed grid per metric.

    ``h = s * n^(-1/5)``; the grid runs from ``min - range/2`` to
    ``max + range/2``.  Each distinct value adds ``count * phi(z)`` to the grid
    points within reach of it (all others receive exactly 0), and the sums
    are combined map-side per ``(metric, i)``.  Metrics with fewer than two
    distinct values give no rows.
    """
    counts = value_counts(values)
    clean = values.filter(F.col("v").isNotNull() & ~F.isnan("v"))
    params = clean.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
        F.min("v").alias("vmin"), F.max("v").alias("vmax"))
    params = (params.filter((F.col("n") >= 2) & (F.col("vmax") > F.col("vmin")))
              .withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
              .withColumn("gx0", F.col("vmin") - (F.col("vmax") - F.col("vmin")) / 2)
              .withColumn("step", 2 * (F.col("vmax") - F.col("vmin")) / F.lit(grid_points - 1)))
    j = counts.join(F.broadcast(params), "metric")
    reach = F.lit(_KERNEL_REACH) * F.col("h")
    first = F.greatest(F.lit(0), F.ceil((F.col("v") - reach - F.col("gx0")) / F.col("step")))
    last = F.least(F.lit(grid_points - 1),
                   F.floor((F.col("v") + reach - F.col("gx0")) / F.col("step")))
    pts = j.withColumn("i", F.explode(F.sequence(first.cast("int"), last.cast("int"))))
    x = F.col("gx0") + F.col("i") * F.col("step")
    z = (x - F.col("v")) / F.col("h")
    term = F.col("c") * F.exp(-0.5 * z * z)
    sums = pts.groupBy("metric", "i").agg(F.sum(term).alias("__k"))
    grid = params.select("metric", "n", "h", "gx0", "step",
                         F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("i"))
    out = grid.join(sums, ["metric", "i"], "left")
    norm = F.lit(1.0 / (2 * 3.141592653589793) ** 0.5) / (F.col("n") * F.col("h"))
    return out.select("metric", F.col("i").cast("int"),
                      (F.col("gx0") + F.col("i") * F.col("step")).alias("x"),
                      (F.coalesce("__k", F.lit(0.0)) * norm).alias("density"))


def approx_quantiles(values: DataFrame, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """``(q, value)`` rows from one mergeable quantile sketch over all values."""
    v = values.filter(F.col("v").isNotNull())
    pct = F.percentile_approx("v", qs, accuracy).alias("p")
    agg = v.agg(pct, F.count(F.lit(1)).alias("n"))
    return (agg.filter(F.col("n") > 0)
            .select(F.posexplode("p").alias("k", "value"))
            .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("k") + 1)
                    .alias("q"), F.col("value").cast("double")))
