"""Near-duplicate classes from DartMinHash signatures, banded buckets and exact similarity checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busweave.llm.batches import in_slices, with_columns
from busweave.llm.components import connected_components
from busweave.llm.staging import staged
from busweave.llm.url_filter import BloomFilter

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 5
PARITY_BITS = 2048
# What one side of a comparison inside a task holds at most, about.
BLOCK_TEXTS, BLOCK_SHINGLES = 1_000, 500_000
# Chance of 0, 1, 2, ... darts in a unit area at one dart per unit on average.
DARTS_PER_CELL = np.cumsum(np.exp(-1) / np.array([1, 1, 2, 6, 24, 120, 720, 5040, 40320], dtype="float64"))


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit integers, element by element."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct hashes of ``size`` consecutive word hashes; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words.astype("uint64")
    size, words = min(size, len(words)), words.astype("uint64")
    total = np.zeros(len(words) - size + 1, dtype="uint64")
    for i in range(size):
        total = mixed(total + words[i:len(words) - size + 1 + i])
    return np.unique(total)


def dart_signature(elements: np.ndarray, weights: np.ndarray | None = None,
                   coordinates: int = BANDS * BAND_ROWS) -> np.ndarray:
    """DartMinHash signature of a weighted set: two sets agree in a coordinate as often as they are similar.

    Each element owns a plane of weight by rank, covered with random darts at one
    per unit area and fixed by hashing alone.  An element of weight w keeps the
    darts below w, each dart belongs to one coordinate, and each coordinate keeps
    its dart of lowest rank.  Only ranks up to a limit that falls with the total
    weight are looked at, so a long text throws about one dart per element and a
    short one a few hundred in all; if a coordinate stays empty, the next band of
    ranks is thrown as well.  Without weights every element weighs 1 and the
    similarity is the Jaccard similarity of the sets.
    """
    weights = np.ones(len(elements)) if weights is None else np.asarray(weights, dtype="float64")
    elements, weights = elements[weights > 0], weights[weights > 0]
    signature = np.zeros(coordinates, dtype="uint64")
    if not len(elements):
        return signature
    cells = np.ceil(weights).astype("int64")
    element = np.repeat(np.arange(len(elements)), cells)
    row = np.arange(len(element)) - np.repeat(np.cumsum(cells) - cells, cells)
    seeds = mixed(elements[element] + row.astype("uint64"))
    missing, rank = np.ones(coordinates, dtype=bool), 0
    step = int(np.ceil(coordinates * (np.log(coordinates) + 2) / weights.sum()))
    while missing.any():
        layers = np.arange(rank + 1, rank + step + 1, dtype="uint64") << np.uint64(32)
        cell = mixed(seeds[:, None] + layers[None, :]).ravel()
        darts = np.searchsorted(DARTS_PER_CELL, (cell >> np.uint64(11)) * 2.0 ** -53)
        at = np.repeat(np.arange(len(cell)), darts)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mixed(cell[at] + nth.astype("uint64") + np.uint64(1))
        place = mixed(dart)
        height = row[at // step] + (place >> np.uint64(32)) * 2.0 ** -32
        below = height < weights[element[at // step]]
        at, dart, place = at[below], dart[below], place[below]
        order = np.argsort(-(at % step + (place & np.uint64(0xFFFFFFFF)) * 2.0 ** -32))
        coordinate = (dart[order] % np.uint64(coordinates)).astype("int64")
        found = np.zeros(coordinates, dtype="uint64")
        found[coordinate] = dart[order]  # the last, lowest-ranked dart of a coordinate stays
        signature[missing] = found[missing]
        missing[coordinate] = False
        rank += step
    return signature


def word_text(text: Column) -> Column:
    """The lower-cased words of a text, cut at white space and joined by single spaces; null counts as empty."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " "))


def text_key(text: Column) -> Column:
    """A 128-bit name for a text's sequence of words."""
    return F.unhex(F.md5(word_text(text)))


def hashed_words(rows: DataFrame) -> DataFrame:
    """``node`` and ``words`` (a hash of each word) of rows with ``node`` and ``body``."""
    text = word_text(F.col("body"))
    words = F.when(text != "", F.split(text, " ")).otherwise(F.array().cast("array<string>"))
    return rows.select("node", F.transform(words, lambda w: F.xxhash64(w)).alias("words"))


def _as_lists(column: pa.Array) -> Iterator[np.ndarray]:
    """The rows of a column of integer lists, as views into its values."""
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends, ends[1:]))


def band_buckets(texts: DataFrame, bands: int = BANDS, band_rows: int = BAND_ROWS,
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``bucket``, ``node`` and ``size`` (its shingles) for each band of each text; columns in: ``node`` and ``words`` (word hashes)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows, buckets, sizes = [], [], []
            for i, words in enumerate(_as_lists(batch["words"])):
                elements = shingles(words, shingle_words)
                if len(elements):
                    signature = dart_signature(elements, coordinates=bands * band_rows).reshape(bands, band_rows)
                    key = np.arange(bands, dtype="uint64")
                    for column in signature.T:
                        key = mixed(key + column)
                    rows.append(np.full(bands, i))
                    buckets.append(key.view("int64"))
                    sizes.append(np.full(bands, len(elements)))
            rows = np.concatenate(rows) if rows else np.zeros(0, "int64")
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(np.concatenate(buckets) if buckets else rows, pa.int64()),
                "node": batch["node"].take(pa.array(rows)),
                "size": pa.array(np.concatenate(sizes) if sizes else rows, pa.int64())})

    return texts.select("node", "words").mapInArrow(sign, "bucket long, node binary, size long")


def shingle_sets(texts: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``node`` and ``shingles``; columns in: ``node`` and ``words`` (word hashes)."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [shingles(words, shingle_words).view("int64") for words in _as_lists(batch["words"])]
            yield pa.RecordBatch.from_pydict({"node": batch["node"], "shingles": pa.array(sets, pa.list_(pa.int64()))})

    return texts.select("node", "words").mapInArrow(collect, "node binary, shingles array<bigint>")


def shingle_parities(sets: DataFrame) -> DataFrame:
    """Adds ``parity`` to ``node`` and ``shingles``: for each of 2048 classes of shingles, whether the text has an odd number.

    A class whose parity differs between two texts holds a shingle that only one of them has.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            odd = [np.bincount(elements & (PARITY_BITS - 1), minlength=PARITY_BITS) & 1
                   for elements in _as_lists(batch["shingles"])]
            bits = [np.packbits(o.astype(bool)).view("int64") for o in odd]
            yield with_columns(batch, parity=pa.array(bits, pa.list_(pa.int64())))

    return sets.select("node", "shingles").mapInArrow(
        count, "node binary, shingles array<bigint>, parity array<bigint>")


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets have at least the given Jaccard similarity."""
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
        .select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("both"))
        .where(F.col("shared") >= similarity * (F.col("both") - F.col("shared"))).select("a", "b")
    )


def similar_in_block(block: pa.Table, similarity: float = SIMILARITY) -> pa.Table:
    """Pairs (``a``, ``b``) of similar texts of a block that join all its classes that similar texts can join.

    Columns in: ``slot``, ``node``, ``component``, ``shingles`` and ``parity``.  With two slots
    only texts of different slots are compared.  Texts that are in one class already are
    not, and neither are those whose sizes or parities rule out the similarity.
    """
    block = block.combine_chunks()
    nodes, slot = block["node"].to_pylist(), block["slot"].to_numpy()
    _, label = np.unique(np.array(block["component"].to_pylist(), dtype=object), return_inverse=True)
    sets = list(_as_lists(block["shingles"].combine_chunks()))
    size = np.array([len(x) for x in sets])
    parity = np.stack(list(_as_lists(block["parity"].combine_chunks()))).view("uint64")
    starts = np.cumsum(size) - size
    distinct, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    within, links = slot.min() == slot.max(), []
    for i in range(len(nodes) - 1):
        rest = np.arange(i + 1, len(nodes))
        rest = rest[(label[rest] != label[i]) & (within | (slot[rest] != slot[i]))]
        different = np.bitwise_count(parity[rest] ^ parity[i]).sum(axis=1, dtype="int64")
        most = np.minimum(np.minimum(size[rest], size[i]), (size[rest] + size[i] - different) / 2)
        rest = rest[most >= similarity * (size[rest] + size[i] - most)]
        if not len(rest):
            continue
        own = np.zeros(len(distinct), dtype=bool)
        own[shingle[starts[i]:starts[i] + size[i]]] = True
        shared = np.add.reduceat(own[shingle], starts, dtype="int64")[rest]
        for j in rest[shared >= similarity * (size[rest] + size[i] - shared)]:
            if label[j] != label[i]:
                links.append((max(nodes[i], nodes[j]), min(nodes[i], nodes[j])))
                label[label == label[j]] = label[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})


def _similar_in_buckets(buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) that join all classes which similar members of a bucket can join.

    A bucket's members are dealt to slots of bounded size.  Each two slots, and each slot
    by itself, are compared in a task of their own, so a large bucket needs no large task.
    """
    members = [F.bit_xor(F.xxhash64("node")), F.bit_xor(F.xxhash64(F.lit(1), "node"))]
    slots = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    several = buckets.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                            slots.alias("slots"), members[0].alias("p"), members[1].alias("q"))
    # Buckets with the same members would give the same pairs.
    several = several.where("low != high").groupBy("p", "q").agg(F.min(F.struct("bucket", "slots")).alias("one"))
    slot = F.pmod(F.xxhash64("node"), F.col("slots")).cast("int").alias("slot")
    dealt = buckets.join(several.select("one.*"), "bucket").select(
        "bucket", "node", "component", slot, F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("other"))
    blocks = dealt.select("bucket", F.least("slot", "other").alias("first"), F.greatest("slot", "other").alias("second"),
                          "slot", "node", "component")
    return blocks.join(shingle_parities(sets), "node").groupBy("bucket", "first", "second").applyInArrow(
        lambda block: similar_in_block(block, similarity), "a binary, b binary")


def similar_classes(buckets: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``node`` and ``component`` of texts linked through verified pairs that share a bucket.

    Columns of ``buckets``: ``bucket``, ``node`` and ``size`` (its shingles).  First every member
    is compared with one hub of its bucket, which joins most copies of a text into a
    class without pairing them with each other.  A bucket whose other members are all in one
    class is done: no further link could change anything.  In the rest all members of
    different classes are compared.
    """
    hubs = buckets.groupBy("bucket").agg(F.min(F.struct("node", "size")).alias("hub"))
    others = buckets.join(hubs, "bucket").where("node != hub.node")
    near = F.least("size", "hub.size") >= similarity * F.greatest("size", "hub.size")
    pairs = others.where(near).select(F.greatest("node", "hub.node").alias("a"), F.least("node", "hub.node").alias("b"))
    labels, links = connected_components(_similar(pairs.distinct(), sets, similarity))
    rest = staged(others.select("bucket", "node", "size").join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")), "open_buckets")
    labels, _ = connected_components(links.union(_similar_in_buckets(rest, sets, similarity)))
    return labels


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``class_id`` (smallest id of its class), ``class_size``, ``kept`` and ``text_key`` for every row.

    Texts are sets of word shingles; those with a Jaccard similarity of at least
    ``similarity`` are linked, and linked texts form a class.  Texts with the same
    words are one node from the start, so exact copies cost nothing later.  Band
    buckets propose candidates (a pair at the threshold is missed about once in
    3,000), and exact shingle sets decide.

    A text of fewer words than a shingle is one shingle.  Texts without words, null
    ones included, form one class: they are equal.  Rows that repeat an id fall in
    the class of their own text; rows equal in text and id are all ``kept`` or none.
    A null id is smaller than any other.  An empty table gives an empty result.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("body"),
                       text_key(F.col(text_col)).alias("node"))
    members = staged(rows.select("doc_id", "node"), "members")

    buckets = staged(band_buckets(hashed_words(rows), shingle_words=shingle_words).distinct(), "buckets")
    several = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    shared = staged(buckets.join(several, "bucket"), "shared_buckets")
    candidates = shared.select("node").distinct()
    likely = BloomFilter(candidates)
    sets = hashed_words(rows.where(likely.may_contain(F.col("node")))).join(candidates, "node", "left_semi")
    sets = shingle_sets(sets, shingle_words).groupBy("node").agg(F.first("shingles").alias("shingles"))
    labels = similar_classes(shared, staged(sets, "shingles"), similarity)
    placed = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    row = F.struct("doc_id", "node")
    classes = placed.groupBy("component").agg(F.min(row).alias("first"), F.count("*").alias("class_size"))
    return placed.join(classes, "component").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", row.eqNullSafe(F.col("first")).alias("kept"),
        F.col("node").alias("text_key"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, one of each class, with their own columns; a row delivered twice stays once."""
    kept = near_duplicate_classes(docs, id_col, text_col).where("kept").select(
        F.struct("doc_id", "text_key").alias("__row"))
    row = F.struct(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"))
    return docs.withColumn("__row", row).join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
