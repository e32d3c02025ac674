"""Removal of long repeated passages, found by column-wise construction of a suffix order.

Every passage of ``length`` bytes holds at least one anchor: a short string whose
hash is lowest among its surroundings.  Equal passages hold equal anchors at equal
places, so only text around equal anchors has to be compared.  The strings around
one anchor are aligned at it and sorted by inserting one symbol of each string per
round, from the last column to the first, while the common prefixes of neighbours
in that order are carried along.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busweave.llm.batches import extended, in_slices, with_columns
from busweave.llm.near_dedup import mixed
from busweave.llm.staging import staged

LENGTH = 400
ANCHOR_BYTES = 100
CHUNK_BYTES = 1 << 20
SORTED_TOGETHER = 4_000
LARGEST_GROUP = 20_000
_BASES = np.array([0x9E3779B97F4A7C15, 0xD1342543DE82EF95], dtype="uint64")


class RollingHash:
    """Two independent 64-bit hashes of any stretch of a byte string, from prefix sums."""

    def __init__(self, data: np.ndarray):
        self.sums, self.scale = [], []
        for base in _BASES:
            inverse = np.uint64(pow(int(base), -1, 1 << 64))
            symbols = mixed(np.arange(256, dtype="uint64") + base)
            power = np.cumprod(np.full(len(data) + 1, base, dtype="uint64"))
            self.scale.append(np.cumprod(np.full(len(data) + 1, inverse, dtype="uint64")))
            self.sums.append(np.concatenate([[np.uint64(0)], np.cumsum(symbols[data] * power[:-1], dtype="uint64")]))

    def of(self, which: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        sums = self.sums[which]
        return mixed((sums[end] - sums[begin]) * self.scale[which][begin])


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    done, reach = values, 1
    while 2 * reach <= width:
        done, reach = pick(done[:-reach], done[reach:]), 2 * reach
    return pick(done[:len(values) - width + 1], done[width - reach:])


def find_anchors(text: bytes, length: int = LENGTH, anchor_bytes: int = ANCHOR_BYTES) -> dict[str, np.ndarray]:
    """Anchors of a text: position, hash of the anchor, and two hashes of the text around it.

    The text around an anchor reaches ``left`` bytes before it and ``right`` bytes from
    it on, enough for every passage that holds the anchor.
    """
    spread = length - anchor_bytes
    found = []
    for chunk in range(0, max(0, len(text) - length + 1), CHUNK_BYTES):
        low = max(0, chunk - spread)
        data = np.frombuffer(text[low:chunk + CHUNK_BYTES + 2 * length], dtype="uint8")
        hashes = RollingHash(data)
        starts = np.arange(chunk - low, min(chunk + CHUNK_BYTES + spread, len(text) - anchor_bytes + 1) - low)
        grams = hashes.of(0, starts, starts + anchor_bytes)
        lowest = _sliding(np.minimum, grams, spread + 1)
        padded = np.concatenate([np.zeros(spread, "uint64"), lowest, np.zeros(spread, "uint64")])
        anchor = np.flatnonzero(_sliding(np.maximum, padded, spread + 1) == grams)
        at = starts[anchor]
        begin, end = np.maximum(at - spread, 0), np.minimum(at + length, len(text) - low)
        found.append((at + low, grams[anchor], hashes.of(0, begin, end) + (at - begin).astype("uint64"),
                      hashes.of(1, begin, end), at - begin, end - at))
    names = ("position", "anchor", "around_1", "around_2", "left", "right")
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, "int64")] * len(names)
    _, once = np.unique(columns[0], return_index=True)
    return {name: c[once].astype("int64") for name, c in zip(names, columns)}


def repeated_starts(groups: np.ndarray, strings: list[bytes], left: np.ndarray, length: int = LENGTH,
                    anchor_bytes: int = ANCHOR_BYTES) -> np.ndarray:
    """Which passages around an anchor also lie around the same anchor elsewhere.

    ``groups`` is sorted; ``strings`` of a group are aligned at their anchor, ``left``
    bytes in.  Row i, column c of the result tells whether the passage that starts
    ``c - (length - anchor_bytes)`` bytes from string i's anchor occurs in another string.

    Each round puts one more symbol in front of every string's suffix.  The new
    order is the old one, stably sorted by that symbol; the common prefix of two new
    neighbours is one more than the least common prefix between them in the old order.
    """
    spread, n = length - anchor_bytes, len(strings)
    text = np.full((spread + length, n), 256, dtype="uint16")
    for i, (s, before) in enumerate(zip(strings, left)):
        text[spread - before:spread - before + len(s), i] = np.frombuffer(s, dtype="uint8")
    group = 257 * np.asarray(groups, dtype="int64")
    result = np.zeros((n, spread + 1), dtype=bool)
    order, common = np.arange(n), np.zeros(n + 1, dtype="int64")
    for column in range(spread + length - 1, -1, -1):
        symbols = text[column][order] + group[order]
        moved = np.argsort(symbols, kind="stable")
        least = np.minimum.reduceat(common, moved + 1)
        order, symbols = order[moved], symbols[moved]
        same = (symbols[1:] == symbols[:-1]) & (text[column][order[1:]] != 256)
        common = np.zeros(n + 1, dtype="int64")
        common[1:n] = np.where(same, least[:-1] + 1, 0)
        if column <= spread:
            long = common >= length
            result[order, column] = long[:-1] | long[1:]
    return result


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last column of every run of true values."""
    padded = np.pad(flags, ((0, 0), (1, 1))).astype("int8")
    row, first = np.nonzero(np.diff(padded, axis=1) == 1)
    _, last = np.nonzero(np.diff(padded, axis=1) == -1)
    return row, first, last - 1


def _compare_groups(slices: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Repeated byte ranges (``text_key``, ``begin``, ``end``) of texts around shared anchors."""
    spread = length - anchor_bytes

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ranges(rows: pa.Table) -> pa.RecordBatch:
            anchors = rows["anchor"].to_numpy()
            groups = np.concatenate([[0], np.cumsum(anchors[1:] != anchors[:-1])])
            flags = repeated_starts(groups, rows["around"].to_pylist(), rows["left"].to_numpy(), length, anchor_bytes)
            row, first, last = _runs(flags)
            position = rows["position"].to_numpy()[row] - spread
            return pa.RecordBatch.from_pydict({
                "text_key": rows["text_key"].combine_chunks().take(pa.array(row)),
                "begin": position + first, "end": position + last + length})

        waiting = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            waiting = new if waiting is None else pa.concat_tables([waiting, new])
            while len(waiting) > SORTED_TOGETHER:
                anchors = waiting["anchor"].to_numpy()
                borders = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
                if not len(borders):
                    break
                cut = int(borders[max(0, np.searchsorted(borders, SORTED_TOGETHER, side="right") - 1)])
                yield ranges(waiting.slice(0, cut))
                waiting = waiting.slice(cut)
        if waiting is not None and len(waiting):
            yield ranges(waiting)

    return slices.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        compare, "text_key binary, begin long, end long")


def _compare_passages(slices: DataFrame, length: int) -> DataFrame:
    """The same ranges for anchors with very many different surroundings, from counts of hashed passages.

    Counting combines before the shuffle, so no task ever holds such an anchor's texts together.
    """
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("text_key", "position", "left", "around"))
            for key, position, left, around in zip(*columns):
                hashes = RollingHash(np.frombuffer(around, dtype="uint8"))
                starts = np.arange(max(0, len(around) - length + 1))
                yield pa.RecordBatch.from_pydict({
                    "text_key": pa.array([key] * len(starts), pa.binary()), "begin": position - left + starts,
                    "passage_1": hashes.of(0, starts, starts + length).astype("int64"),
                    "passage_2": hashes.of(1, starts, starts + length).astype("int64")})

    rows = staged(slices.mapInArrow(passages, "text_key binary, begin long, passage_1 long, passage_2 long"), "passages")
    place = F.struct("text_key", "begin")
    repeated = rows.groupBy("passage_1", "passage_2").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b")
    return rows.join(repeated, ["passage_1", "passage_2"]).select(
        "text_key", "begin", (F.col("begin") + length).alias("end"))


def repeated_ranges(texts: DataFrame, length: int = LENGTH, anchor_bytes: int = ANCHOR_BYTES,
                    largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Byte ranges covered by passages of ``length`` bytes that start in more than one place.

    In: ``doc_id``, ``text_key`` (a digest of the text) and ``body``.  Out: ``text_key`` and
    ``ranges`` (array of begin and end, in no order, may overlap).
    """
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [find_anchors(t.encode("utf-8"), length, anchor_bytes) for t in batch["body"].to_pylist()]
            row = np.repeat(np.arange(len(found)), [len(x["position"]) for x in found])
            yield pa.RecordBatch.from_pydict({
                "text_key": batch["text_key"].take(pa.array(row)),
                **{name: np.concatenate([x[name] for x in found]) for name in found[0]}})

    around = ["anchor", "around_1", "around_2"]
    places = staged(texts.select("text_key", "body").mapInArrow(
        anchors, "text_key binary, position long, anchor long, around_1 long, around_2 long, left long, right long"),
        "anchors")
    contexts = places.groupBy(around).agg(
        F.count("*").alias("n"), F.min(F.struct("text_key", "position", "left", "right")).alias("one"))
    shared = contexts.groupBy("anchor").agg(F.count("*").alias("contexts"), F.sum("n").alias("total")).where("total > 1")
    contexts = staged(contexts.join(shared.drop("total"), "anchor"), "contexts")

    # Surroundings that occur twice repeat as a whole, wherever they occur.
    whole = places.join(contexts.where("n > 1").select(around), around).select(
        "text_key", (F.col("position") - F.col("left")).alias("begin"), (F.col("position") + F.col("right")).alias("end"))

    # Different surroundings of one anchor are compared symbol by symbol, one copy of each.
    wanted = contexts.where("contexts > 1").select("anchor", "contexts", "one.*").groupBy("text_key").agg(
        F.collect_list(F.struct("anchor", "contexts", "position", "left", "right")).alias("wanted"))
    first = texts.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    copies = texts.join(wanted.join(first, "text_key").withColumnRenamed("text_key", "wanted_key"),
                        (F.col("text_key") == F.col("wanted_key")) & F.col("doc_id").eqNullSafe(F.col("first_id")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for key, body, places in zip(*(batch[c].to_pylist() for c in ("text_key", "body", "wanted"))):
                data = body.encode("utf-8")
                yield pa.RecordBatch.from_pylist([
                    {"text_key": key, "anchor": p["anchor"], "contexts": p["contexts"], "position": p["position"],
                     "left": p["left"], "around": data[p["position"] - p["left"]:p["position"] + p["right"]]}
                    for p in places], schema=pa.schema({
                        "text_key": pa.binary(), "anchor": pa.int64(), "contexts": pa.int64(), "position": pa.int64(),
                        "left": pa.int64(), "around": pa.binary()}))

    slices = staged(copies.select("text_key", "body", "wanted").mapInArrow(
        cut, "text_key binary, anchor long, contexts long, position long, left long, around binary"), "surroundings")
    partly = _compare_groups(slices.where(F.col("contexts") <= largest_group), length, anchor_bytes)
    crowded = _compare_passages(slices.where(F.col("contexts") > largest_group), length)
    return whole.union(partly).union(crowded).groupBy("text_key").agg(
        F.collect_set(F.struct("begin", "end")).alias("ranges"))


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", length: int = LENGTH,
                             anchor_bytes: int = ANCHOR_BYTES, largest_group: int = LARGEST_GROUP,
                             whole_characters: bool = False) -> DataFrame:
    """Every row with its repeated passages gone: adds ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere
    else, in the same text or another one; all strings are judged on the input.
    Texts are UTF-8 bytes and null counts as empty.  Matches never cross texts.
    Texts shorter than ``length`` stay whole; texts that occur twice and are long
    enough vanish whole.  With ``whole_characters`` a character that a cut would split
    goes as well, so what is kept stays valid UTF-8.  An empty table gives an empty result; columns with the
    added names are replaced.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "text_key", "ranges")
    body = F.coalesce(F.col(text_col), F.lit(""))
    key = F.unhex(F.md5(body))
    ranges = staged(repeated_ranges(docs.select(F.col(id_col).alias("doc_id"), key.alias("text_key"), body.alias("body")),
                                    length, anchor_bytes, largest_group), "ranges")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            kept, counts = [], []
            for text, found in zip(batch[text_col].to_pylist(), batch["ranges"].to_pylist()):
                data = (text or "").encode("utf-8")
                parts, last, spans = [], 0, 0
                for begin, end in sorted((r["begin"], r["end"]) for r in found or ()):
                    while whole_characters and begin > 0 and data[begin] & 0xC0 == 0x80:
                        begin -= 1
                    while whole_characters and end < len(data) and data[end] & 0xC0 == 0x80:
                        end += 1
                    if begin > last or not spans:
                        parts.append(data[last:begin])
                        spans += 1
                    last = max(last, end)
                kept.append(b"".join([*parts, data[last:]]))
                counts.append((len(data), len(data) - len(kept[-1]), spans))
            sizes = np.array(counts, dtype="int64").reshape(-1, 3)
            rest = pa.RecordBatch.from_arrays(batch.columns[:-1], batch.schema.names[:-1])
            yield with_columns(rest, kept=pa.array(kept, pa.binary()), n_bytes=pa.array(sizes[:, 0]),
                               n_removed=pa.array(sizes[:, 1]), n_spans=pa.array(sizes[:, 2]))

    joined = docs.withColumn("text_key", key).join(ranges, "text_key", "left").drop("text_key")
    return joined.mapInArrow(remove, extended(docs, "kept binary, n_bytes long, n_removed long, n_spans long"))


def cut_repeated_passages(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The documents with repeated passages cut out of their text; untouched texts stay as they are, null ones too.

    A character that a cut splits goes as well.
    """
    cleaned = remove_repeated_passages(docs, text_col, id_col, whole_characters=True)
    rest = F.col("kept").cast("string")
    return cleaned.withColumn(text_col, F.when(F.col("n_removed") > 0, rest).otherwise(F.col(text_col))).select(docs.columns)
