"""Quality scores by similarity-weighted votes of labelled neighbours in a latent semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busweave.llm.batches import extended, with_columns
from busweave.llm.labelled import sample_per_label

TERMS = 4096
LATENT = 48
NEIGHBOURS = 9
SHARPNESS = 12
LABELLED_ROWS = 1500  # of each label, at most about
CHUNK_BYTES = 1 << 18
BLOCK_ROWS = 512


def _byte_shapes() -> np.ndarray:
    """Lower-case letters, capitals and digits become one sign each; other bytes stand for themselves."""
    shapes = np.arange(256, dtype="uint32")
    shapes[ord("a"):ord("z") + 1] = ord("a")
    shapes[ord("A"):ord("Z") + 1] = ord("A")
    shapes[ord("0"):ord("9") + 1] = ord("0")
    shapes[128:] = ord("a")
    return shapes


SHAPES = _byte_shapes()


def term_counts(text: str) -> np.ndarray:
    """Counts of hashed terms of a whole text: its byte shapes in fours, its letters in threes, and repeated words."""
    counts = np.zeros(TERMS, dtype="float64")
    data = np.frombuffer(text.encode("utf-8"), dtype="uint8")
    half = TERMS // 2
    for start in range(0, len(data), CHUNK_BYTES):
        part = data[start:start + CHUNK_BYTES + 3]
        shape = SHAPES[part]
        fours = shape[:-3] | shape[1:-2] << 8 | shape[2:-1] << 16 | shape[3:] << 24
        counts[:half] += np.bincount((fours * np.uint32(2654435761)) >> 21, minlength=half)
        letters = part.astype("uint32")
        threes = letters[:-2] | letters[1:-1] << 8 | letters[2:] << 16
        counts[half:] += np.bincount((threes * np.uint32(2246822519)) >> 21, minlength=half)
    words = text.split()
    counts[0] += 4 * sum(map(str.__eq__, words, words[1:]))
    return counts


@dataclass
class NeighbourVotes:
    """Labelled documents as unit vectors of a latent space; its size does not depend on the corpus."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, latent: int = LATENT) -> NeighbourVotes:
        """Truncated singular value decomposition of the labelled rows' weighted term counts."""
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.3
        model = cls(weights, np.eye(1), np.zeros((0, 1)), labels.astype("float64"))
        terms = model.terms(counts)
        basis = np.random.default_rng(0).standard_normal((terms.shape[1], min(latent + 16, *terms.shape)))
        for _ in range(4):
            basis, _ = np.linalg.qr(terms.T @ (terms @ basis))
        _, _, rotation = np.linalg.svd(terms @ basis, full_matrices=False)
        model.axes = (basis @ rotation.T)[:, :latent]
        model.vectors = model.place(counts)
        return model

    def terms(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.sqrt(counts) * self.weights
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)

    def place(self, counts: np.ndarray) -> np.ndarray:
        vectors = self.terms(counts) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def score(self, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Share of the nearest labelled rows' similarity that votes 1; 0 where nothing is similar."""
        cosines = self.place(counts) @ self.vectors.T
        k = min(neighbours, cosines.shape[1])
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k] if k else np.zeros((len(counts), 0), int)
        votes = np.clip(np.take_along_axis(cosines, nearest, axis=1), 0, 1) ** SHARPNESS
        return (votes * self.labels[nearest]).sum(axis=1) / np.maximum(votes.sum(axis=1), 1e-12)


def learn_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                  rows_per_label: int = LABELLED_ROWS) -> NeighbourVotes:
    """Fit on at most about ``rows_per_label`` rows of each label (0 and 1); rows without label are left out.

    Texts are counted on the executors; the driver gets one row of fixed size for each sampled text.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.coalesce(F.col(text_col), F.lit("")).alias("body"), F.col(label_col).cast("int").alias("label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [term_counts(t).astype("float32").tobytes() for t in batch["body"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"label": batch["label"], "counts": pa.array(counts, pa.binary())})

    found = sample_per_label(rows, "label", "body", rows_per_label).mapInArrow(count, "label int, counts binary").collect()
    if not found:
        return NeighbourVotes(np.ones(TERMS), np.zeros((TERMS, 1)), np.zeros((0, 1)), np.zeros(0))
    counts = np.stack([np.frombuffer(r["counts"], dtype="float32") for r in found])
    return NeighbourVotes.fit(counts, np.array([r["label"] for r in found]))


def score_quality(docs: DataFrame, model: NeighbourVotes, text_col: str = "text") -> DataFrame:
    """Every row with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on) added.

    The labelled vectors travel with the tasks, and each block of documents is
    compared with all of them by one matrix product.  Null and empty texts resemble
    nothing and score 0.  Existing columns of those names are replaced.
    """
    docs = docs.drop("score", "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                scores = model.score(np.stack([term_counts(t or "") for t in block[text_col].to_pylist()]))
                yield with_columns(block, score=pa.array(scores), predicted=pa.array((scores >= 0.5).astype("int32")))

    return docs.mapInArrow(score, extended(docs, "score double, predicted int"))
