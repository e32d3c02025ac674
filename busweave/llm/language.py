"""Language identification: averaged embeddings of hashed subwords under a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busweave.llm.batches import extended, in_slices, with_columns
from busweave.llm.labelled import sample_per_label

BUCKETS = 1 << 17
DIMENSIONS = 16
ROWS_PER_LANGUAGE = 1000  # at most about
EPOCHS = 6
CHUNK_BYTES = 1 << 17
UNDETERMINED = "und"
# Digits, signs and white space of ASCII all read as word borders.
_BORDERS = bytes(c if chr(c).isalpha() or c >= 128 else 32 for c in range(256))


def subwords(text: str) -> Iterator[np.ndarray]:
    """Buckets of a whole text's subwords (three and four bytes within or across word borders), in chunks."""
    data = np.frombuffer(b" ".join((" " + text.lower() + " ").encode("utf-8").translate(_BORDERS).split()), dtype="uint8")
    if not len(data):
        return
    data = np.concatenate([[32], data, [32, 32]]).astype("uint32")
    for start in range(0, len(data) - 3, CHUNK_BYTES):
        part = data[start:start + CHUNK_BYTES + 3]
        threes = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16
        fours = threes | part[3:] << 24
        yield np.concatenate([(threes * np.uint32(2654435761)) >> 16, ((fours * np.uint32(2246822519)) >> 16) + (BUCKETS // 2)])


def has_letters(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Subword embeddings, softmax weights, and the calibration of the scores."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.5
    least_evidence: float = 0.0

    @classmethod
    def fit(cls, texts: list[tuple[np.ndarray, np.ndarray]], languages: list[str], seed: int = 0) -> LanguageModel:
        """Stochastic gradient descent over texts given as distinct buckets and their shares.

        A fifth of the texts is set aside to calibrate: the temperature that makes the
        scores probabilities, and two limits below which a text is rejected.  The score
        limit is missed by at most one in a thousand rightly named texts and never above
        0.5.  Subwords that were never seen add nothing to a text's average, so a text in
        a foreign language has a short average vector: less than a third as long as nearly
        every known text's.
        """
        names = sorted(set(languages))
        rng = np.random.default_rng(seed)
        model = cls(names, np.zeros((BUCKETS, DIMENSIONS), "float32"),
                    rng.standard_normal((DIMENSIONS, len(names))).astype("float32"))
        target = np.array([names.index(x) for x in languages])
        order = rng.permutation(len(texts))
        aside, learn = order[:len(order) // 5], order[len(order) // 5:]
        steps, done = EPOCHS * max(1, len(learn)), 0
        for _ in range(EPOCHS):
            for i in rng.permutation(learn):
                buckets, shares = texts[i]
                rate = np.float32(2.0 * (1 - done / steps) + 0.01)
                hidden = shares @ model.embeddings[buckets]
                error = softmax(hidden @ model.weights)
                error[target[i]] -= 1
                back = model.weights @ error
                model.weights -= np.float32(0.1) * rate * np.outer(hidden, error)
                model.embeddings[buckets] -= 20 * rate * shares[:, None] * back
                done += 1
        if len(aside):
            hidden = np.stack([texts[i][1] @ model.embeddings[texts[i][0]] for i in aside])
            logits = hidden @ model.weights
            rows, truth = np.arange(len(aside)), target[aside]
            loss = {t: -np.log(softmax(logits / t)[rows, truth] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
            model.temperature = float(min(loss, key=loss.get))
            scores = softmax(logits / model.temperature)
            right = scores.max(axis=1)[scores.argmax(axis=1) == truth]
            if len(right):
                model.reject_below = float(min(0.5, np.quantile(right, 0.001)))
                model.least_evidence = float(np.quantile(np.linalg.norm(hidden, axis=1), 0.001) / 3)
        return model

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, calibrated score, and whether the text is accepted as written in a known language."""
        if not self.languages or not has_letters(text):
            return UNDETERMINED, 0.0, False
        total, count = np.zeros(DIMENSIONS), 0
        for buckets in subwords(text):
            total += self.embeddings[buckets].sum(axis=0)
            count += len(buckets)
        hidden = total / max(count, 1)
        scores = softmax(hidden @ self.weights / self.temperature)
        best = int(scores.argmax())
        accepted = scores[best] >= self.reject_below and np.linalg.norm(hidden) >= self.least_evidence
        return self.languages[best], float(scores[best]), bool(accepted)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most about ``rows_per_language`` texts of each language; rows without language or letters are left out.

    Texts are hashed on the executors; the driver gets each sampled text's distinct
    buckets, whose number is bounded whatever the text's length.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("body"), F.col(lang_col).alias("label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            labels, buckets, shares = [], [], []
            for label, text in zip(batch["label"].to_pylist(), batch["body"].to_pylist()):
                if has_letters(text):
                    counts = sum(np.bincount(b, minlength=BUCKETS) for b in subwords(text))
                    found = np.flatnonzero(counts)
                    labels.append(label)
                    buckets.append(found.astype("int32").tobytes())
                    shares.append((counts[found] / counts.sum()).astype("float32").tobytes())
            yield pa.RecordBatch.from_pydict({"label": pa.array(labels, pa.string()),
                                              "buckets": pa.array(buckets, pa.binary()),
                                              "shares": pa.array(shares, pa.binary())})

    found = sample_per_label(rows, "label", "body", rows_per_language).mapInArrow(
        count, "label string, buckets binary, shares binary").collect()
    texts = [(np.frombuffer(r["buckets"], "int32"), np.frombuffer(r["shares"], "float32")) for r in found]
    return LanguageModel.fit(texts, [r["label"] for r in found])


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Every row with ``lang_pred``, ``score`` (0 to 1) and ``accepted`` added.

    Null texts and texts without letters are ``und`` with score 0 and not accepted.
    Texts of any length are read whole.  Existing columns of those names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "accepted")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [model.predict(t or "") for t in batch[text_col].to_pylist()]
            yield with_columns(batch, lang_pred=pa.array([x[0] for x in found], pa.string()),
                               score=pa.array([x[1] for x in found], pa.float64()),
                               accepted=pa.array([x[2] for x in found], pa.bool_()))

    return docs.mapInArrow(identify, extended(docs, "lang_pred string, score double, accepted boolean"))
