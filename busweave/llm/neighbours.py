"""Approximate nearest neighbours through learned partitions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busweave.llm.staging import staged

SAMPLE_ROWS = 8192
GRAPH_NEIGHBOURS = 10
ROWS_PER_PARTITION = 2_000
MOST_PARTITIONS = 256
RECALL = 0.95
HIDDEN = 128
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 2_000


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def neighbour_graph(vectors: np.ndarray, neighbours: int = GRAPH_NEIGHBOURS) -> np.ndarray:
    """The nearest other rows of every row."""
    k, square = min(neighbours, len(vectors) - 1), (vectors ** 2).sum(axis=1)
    found = []
    for start in range(0, len(vectors), 1024):
        block = vectors[start:start + 1024]
        distance = square[None, :] - 2 * block @ vectors.T
        distance[np.arange(len(block)), start + np.arange(len(block))] = np.inf
        found.append(np.argpartition(distance, max(k - 1, 0), axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int, seed: int = 0) -> np.ndarray:
    """Halve the graph again and again along its slowest-mixing direction, at the median: equal parts, few cut edges."""
    rng = np.random.default_rng(seed)
    part = np.zeros(len(graph), dtype="int64")
    edges = np.stack([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()])
    for _ in range(int(np.log2(parts))):
        inside = edges[:, part[edges[0]] == part[edges[1]]]
        degree = 1 + np.bincount(inside.ravel(), minlength=len(graph))
        sizes = np.bincount(part)
        value = rng.standard_normal(len(graph))
        for _ in range(60):
            weighted = value * degree
            value = value - (np.bincount(part, weighted) / np.bincount(part, degree))[part]
            around = np.bincount(inside[0], value[inside[1]], len(graph)) + np.bincount(inside[1], value[inside[0]], len(graph))
            value = (value + around) / degree
            value /= np.sqrt(np.bincount(part, value ** 2) / sizes + 1e-300)[part]
        order = np.lexsort((value, part))
        rank = np.arange(len(graph)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        upper = np.zeros(len(graph), dtype="int64")
        upper[order] = rank >= np.repeat(sizes // 2, sizes)
        part = 2 * part + upper
    return part


@dataclass
class Router:
    """A small neural classifier that tells in which partitions a vector's neighbours probably lie."""

    centre: np.ndarray
    scale: float
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, parts: int, seed: int = 0) -> Router:
        """Partition the rows' neighbour graph, then learn where each row's neighbours went."""
        rng = np.random.default_rng(seed)
        centre = vectors.mean(axis=0)
        scale = float(np.sqrt(((vectors - centre) ** 2).mean())) or 1.0
        size = vectors.shape[1] + 1
        model = cls(centre, scale, rng.standard_normal((size, HIDDEN)) * np.sqrt(2 / size),
                    rng.standard_normal((HIDDEN + 1, parts)) * 0.01)
        if parts == 1:
            return model
        graph = neighbour_graph(vectors)
        part = balanced_parts(graph, parts)
        target = np.zeros((len(vectors), parts))
        np.add.at(target, (np.arange(len(vectors))[:, None], part[graph]), 0.5 / graph.shape[1])
        target[np.arange(len(vectors)), part] += 0.5
        inputs = model.scaled(vectors)
        moments = [np.zeros_like(w) for w in (model.first, model.second)]
        squares = [np.zeros_like(w) for w in (model.first, model.second)]
        step = 0
        for epoch in range(25):
            order = rng.permutation(len(vectors))
            for rows in np.array_split(order, max(1, len(order) // 256)):
                step += 1
                x = inputs[rows]
                hidden = np.pad(np.maximum(x @ model.first, 0), ((0, 0), (0, 1)), constant_values=1)
                error = (_softmax(hidden @ model.second) - target[rows]) / len(rows)
                back = (error @ model.second[:-1].T) * (hidden[:, :-1] > 0)
                for w, g, m, s in zip((model.first, model.second), (x.T @ back, hidden.T @ error), moments, squares):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= 0.003 * (1 - epoch / 26) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
        return model

    def scaled(self, vectors: np.ndarray) -> np.ndarray:
        return np.pad((vectors - self.centre) / self.scale, ((0, 0), (0, 1)), constant_values=1)

    def ranked(self, vectors: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` likeliest partitions of every row, likeliest first."""
        hidden = np.pad(np.maximum(self.scaled(vectors) @ self.first, 0), ((0, 0), (0, 1)), constant_values=1)
        return np.argsort(-(hidden @ self.second), axis=1, kind="stable")[:, :most]

    def probes_for(self, queries: np.ndarray, vectors: np.ndarray, recall: float, k: int = 10) -> int:
        """The fewest partitions that hold ``recall`` of the ``k`` nearest vectors of queries it was not fitted on."""
        parts = self.second.shape[1]
        if parts == 1 or not len(queries):
            return parts
        distance = (vectors ** 2).sum(axis=1) - 2 * queries @ vectors.T
        nearest = np.argpartition(distance, k, axis=1)[:, :k]
        own = self.ranked(vectors, 1)[:, 0][nearest]
        probe = (self.ranked(queries, parts)[:, :, None] == own[:, None, :]).argmax(axis=1)
        return int(np.quantile(probe, recall, method="higher")) + 1


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def nearest_in_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The exact ``k`` nearest vectors of a block for each query, ties to the smaller id.

    A matrix product finds who can be among them; those distances are then computed term by term.
    """
    vectors = vectors.drop_duplicates("vec_id")
    ids, points = vectors["vec_id"].to_numpy(), np.stack(vectors["vector"]).astype("float64")
    square, found = (points ** 2).sum(axis=1), []
    for query_id, query in zip(queries["query_id"], queries["query"]):
        query = np.asarray(query, dtype="float64")
        rough = square - 2 * points @ query + query @ query
        rough[ids == query_id] = np.inf
        slack = 1e-9 * (square.max() + query @ query)
        last = np.partition(rough, min(k, len(rough)) - 1)[min(k, len(rough)) - 1]
        near = np.flatnonzero((rough <= last + slack) & np.isfinite(rough))
        score = np.sqrt(((points[near] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], score))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", sample_rows: int = SAMPLE_ROWS,
                       rows_per_partition: int = ROWS_PER_PARTITION, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance) of each query's nearest rows.

    The router is fitted on at most about ``sample_rows`` vectors; every usable row is
    indexed in its likeliest partition.  A query visits its likeliest partitions, as many
    as held-out sample rows need to find ``recall`` of their neighbours and at least until
    they hold ``k`` other rows, and is compared exactly with all rows there.  Clustered vectors need few; vectors without any
    structure need most.  A partition that holds many rows or queries, as when one vector is very frequent, is
    dealt out over blocks of bounded size whose best rows are merged.

    Vectors that are null, zero, of another length than most, or hold null or
    non-finite components take no part.  Rows that repeat an id count once.  With fewer
    than ``k`` other rows all are returned; an empty table gives an empty result.
    """
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    size, total = sizes
    rows = rows.where(F.size("vector") == size)
    parts = 1 << int(np.log2(min(MOST_PARTITIONS, max(1, total // rows_per_partition))))
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < min(1.0, sample_rows / total) * (1 << 30))
    picked = np.array([r[0] for r in sample.select("vector").collect()]).reshape(-1, size)
    parts = min(parts, 1 << int(np.log2(max(1, len(picked) // 16))))
    aside, fitted = np.split(picked, [len(picked) // 16 if parts > 1 else 0])
    router = Router.fit(fitted if len(fitted) else np.zeros((1, size)), parts)
    probes = router.probes_for(aside, fitted, recall, k)

    @F.pandas_udf("int")
    def likeliest(column: pd.Series) -> pd.Series:
        return pd.Series(router.ranked(np.stack(column), 1)[:, 0].astype("int32"))

    routed = staged(rows.withColumn("part", likeliest("vector")), "routed_vectors")
    indexed = routed.select("vec_id", "vector", "part")
    held = np.zeros(parts, dtype="int64")
    for part, ids in routed.groupBy("vec_id").agg(F.min("part").alias("part")).groupBy("part").count().collect():
        held[part] = ids

    @F.pandas_udf("array<int>")
    def visited(column: pd.Series) -> pd.Series:
        ranked = router.ranked(np.stack(column), parts).astype("int32")
        enough = (np.cumsum(held[ranked], axis=1) <= k).sum(axis=1) + 1
        return pd.Series([row[:max(probes, n)] for row, n in zip(ranked, enough)])

    asked = staged(routed.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
                                                   visited("vector").alias("parts")), "routed_queries")
    asked = asked.select("query_id", "query", F.explode("parts").alias("part"))
    blocks = indexed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("row_blocks")).join(
        asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("query_blocks")), "part")

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row goes to one of its side's blocks, and there meets every block of the other side."""
        row_id, row = table.columns[:2]
        return table.join(F.broadcast(blocks), "part").select(
            row_id, row, "part", F.pmod(F.xxhash64(row_id), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    keys = ["part", "row_blocks", "query_blocks"]
    found = dealt(asked, "query_blocks", "row_blocks").groupBy(keys).cogroup(
        dealt(indexed, "row_blocks", "query_blocks").groupBy(keys)).applyInPandas(
        lambda q, v: nearest_in_block(q.drop_duplicates("query_id"), v, k) if len(q) and len(v) else
        pd.DataFrame({"query_id": [], "vec_id": [], "score": []}), "query_id long, vec_id long, score double")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "row")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "row.vec_id", "row.score")
