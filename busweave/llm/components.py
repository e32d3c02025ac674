"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busweave.llm.staging import staged


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node around their centre: larger neighbours, or the smaller ones and the centre."""
    if larger:
        around = edges.select(F.col("a").alias("centre"), F.col("b").alias("other")).union(
            edges.select(F.col("b").alias("centre"), F.col("a").alias("other")))
    else:
        around = edges.select(F.greatest("a", "b").alias("centre"), F.least("a", "b").alias("other"))
    lowest = around.groupBy("centre").agg(F.min("other").alias("low")).withColumn("low", F.least("low", "centre"))
    joined = around.join(lowest, "centre")
    if larger:
        linked = joined.where("other > centre").select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        linked = joined.select(F.col("other").alias("a"), F.col("low").alias("b")).union(
            lowest.select(F.col("centre").alias("a"), F.col("low").alias("b")))
    return linked.where("a != b").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour ``b`` has no other neighbour."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("centre")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    links = ends.groupBy("node").agg((F.sum("below") + F.max("centre")).alias("n"), F.max("below").alias("below"))
    return links.where("below = 1 AND n > 1").isEmpty()


def connected_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node`` and ``component`` (its smallest node) for every node with an edge (``a``, ``b``); and edges that tell the same.

    Alternates large-star and small-star steps, each a distributed aggregation and
    join over a written table, until the edges are stars around the smallest nodes.
    The second result has one edge per node, to go on from when more edges come.
    """
    edges = staged(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _are_stars(edges):
        edges = staged(_stars(_stars(edges, larger=True), larger=False), "edges")
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres), edges
