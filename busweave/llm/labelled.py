"""Splitting labelled documents into learning and held-out rows, and drawing bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: Column) -> Column:
    """A fixed third of all ids, never learned from."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def sample_per_label(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """At most about ``most`` rows of every label, spread evenly by a hash of ``key``.

    The labels (a short list: languages, marks) are counted first, so each gets its own share.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == value, min(1.0, most / count)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1 << 30)) < share * (1 << 30))
