"""Exact dense row numbers without funnelling a large group through one task.

``row_number()`` over a window partitioned by, say, a city and day sorts the
whole day in a single task.  Here the group is first cut into ordered
*splits* (a prefix of the sort order, such as bus and hour), the size of
every split is counted with a map-side-combined aggregate, and a window
over those small count rows turns sizes into offsets.  Each row's number is
its split's offset plus its rank inside the split, so only one split at a
time has to be sorted together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, partition: list[str], order: list[Column],
                split: list, name: str, start: int = 1) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... within ``partition`` in ``order``.

    ``split`` must be non-decreasing along ``order`` within a partition
    (a prefix of the ordering, e.g. the bus code, or the bus code and the
    hour of the timestamp, when ordering by bus code then timestamp).
    Column names are used as they are, so the result stays hash-partitioned
    by ``partition`` + ``split`` for later steps on those keys.
    """
    skeys = [c if isinstance(c, str) else f"__split{i}" for i, c in enumerate(split)]
    keyed = df.withColumns({k: c for k, c in zip(skeys, split) if not isinstance(c, str)})
    counts = keyed.groupBy(*partition, *skeys).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*partition).orderBy(*skeys).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(c).alias(f"__o_{c}") for c in partition + skeys],
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
    )
    cond = reduce(lambda a, b: a & b,
                  [keyed[c].eqNullSafe(offsets[f"__o_{c}"]) for c in partition + skeys])
    joined = keyed.join(offsets, cond, "inner")
    inner = Window.partitionBy(*partition, *skeys).orderBy(*order)
    out = joined.withColumn(
        name, (F.col("__offset") + F.row_number().over(inner) - 1 + start).cast("long"))
    made = [k for k, c in zip(skeys, split) if not isinstance(c, str)]
    return out.drop(*made, "__offset", *[f"__o_{c}" for c in partition + skeys])
