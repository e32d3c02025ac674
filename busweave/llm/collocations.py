"""Phrases whose words occur together far more often than their parts would by chance.

Texts are parsed into chunks that depend on their content alone, so repeated text gives
repeated chunks.  The different chunks form a dictionary with their frequencies, and
phrases are counted inside the dictionary, each chunk weighing as often as it occurs.
Chunks overlap by one word less than the longest phrase; a phrase belongs to the chunk in
whose own part it starts, so each occurrence counts once.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from busweave.llm.staging import staged

LONGEST_PHRASE = 5
PIECE_ENDS = re.compile(rb"[.,;:!?\n-\r]+")
# Pieces of up to this many words are chunks of their own; longer ones are cut before one word in TRIGGER_EVERY.
WHOLE_PIECE = 32
TRIGGER_EVERY = 16
WORDS_AT_ONCE = 1 << 20
KEYS_AT_ONCE = 1 << 22
MOST_FILTER_BITS = 1 << 28
# Decimals hold the products, which may pass 64 bits.
SCORE = """(1000 * CAST(a AS DECIMAL(16, 0)) * CAST(n AS DECIMAL(17, 0)))
           div (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))"""


def cut_piece(words: list[bytes]) -> Iterator[tuple[bytes, int, int]]:
    """Chunks of one piece: text, words in its own part, and words in all."""
    starts = [0]
    if len(words) > WHOLE_PIECE:
        starts += [i for i in range(1, len(words)) if zlib.crc32(words[i]) % TRIGGER_EVERY == 0]
    for start, end in zip(starts, [*starts[1:], len(words)]):
        chunk = words[start:end + LONGEST_PHRASE - 1]
        yield b" ".join(chunk), end - start, len(chunk)


def parse_texts(docs: DataFrame, text_col: str, group_col: str) -> DataFrame:
    """The dictionary of chunks: ``grp``, ``chunk``, ``own`` and ``size`` (words), ``n`` (occurrences)."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for group, text in zip(batch["grp"].to_pylist(), batch["body"]):
                # Bytes are lower-cased from A to Z only, and all separators are single bytes.
                for piece in PIECE_ENDS.split((text.as_py() or "").encode().lower()):
                    words = piece.split()
                    if len(words) > WHOLE_PIECE:
                        found.update((group, *chunk) for chunk in cut_piece(words))
                    elif words:
                        found[group, b" ".join(words), len(words), len(words)] += 1
                if len(found) > WORDS_AT_ONCE // 4:
                    yield rows(found)
                    found.clear()
        if found:
            yield rows(found)

    def rows(found: Counter) -> pa.RecordBatch:
        groups, chunks, own, size = zip(*found)
        return pa.RecordBatch.from_pydict({
            "grp": pa.array(groups, pa.string()), "chunk": pa.array(chunks, pa.binary()), "own": pa.array(own, pa.int32()),
            "size": pa.array(size, pa.int32()), "n": pa.array(found.values(), pa.int64())})

    texts = docs.select(F.col(group_col).cast("string").alias("grp"), F.col(text_col).alias("body"))
    chunks = texts.mapInArrow(parse, "grp string, chunk binary, own int, size int, n long")
    return staged(chunks.groupBy("grp", "chunk", "own", "size").agg(F.sum("n").alias("n")), "phrase_chunks")


class _Words:
    """The words of many chunks side by side, with hashes of all phrases that start at them."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches)
        self.groups = table["grp"].to_pylist()
        self.words = b" ".join(table["chunk"].to_pylist()).split(b" ")
        size, own = table["size"].to_numpy().astype("int64"), table["own"].to_numpy()
        self.row = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(self.row)) - np.repeat(np.cumsum(size) - size, size)
        self.owned, self.left = place < own[self.row], size[self.row] - place
        self.weight = table["n"].to_numpy()[self.row]
        self.hashes = np.fromiter(map(xxh3_64_intdigest, self.words), "u8", len(self.words))
        seeds = {g: xxh3_64_intdigest(repr(g), 1) for g in set(self.groups)}
        self.seed = np.array([seeds[g] for g in self.groups], "u8")[self.row]

    def phrases(self, n: int, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
        """Hashes of the ``n`` words from each place on; without meaning where fewer are left."""
        total = self.seed.copy()
        for i in range(n):
            total *= np.uint64(factor)
            total[:len(total) - i] += self.hashes[i:]
        return total ^ (total >> np.uint64(29))


def _in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    """Batches put together until they hold ``WORDS_AT_ONCE`` words."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += int(batch["size"].to_numpy().sum())
        if n >= WORDS_AT_ONCE:
            yield _Words(held)
            held, n = [], 0
    if n:
        yield _Words(held)


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set."""
    places = keys & np.uint64(8 * len(bits) - 1)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype("u1") & 1).astype(bool)


def _frequent(chunks: DataFrame, least: int, keys_of: Callable[[_Words], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """A bit array that holds the keys which occur at least ``least`` times.

    Its size follows their number up to ``MOST_FILTER_BITS``.  A full array lets more through,
    which costs time but no phrase: all that pass are counted by their text afterwards.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for words in _in_groups(batches):
            held.append(keys_of(words))
            n += len(held[-1][0])
            if n >= KEYS_AT_ONCE:
                yield summed(held)
                held, n = [], 0
        if n:
            yield summed(held)

    def summed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, weights = map(np.concatenate, zip(*held))
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return pa.RecordBatch.from_pydict({"key": keys[starts].view("i8"), "n": np.add.reduceat(weights[order], starts)})

    counted = chunks.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    frequent = staged(counted.where(F.col("n") >= least).select("key"), "frequent_keys")
    size = 1 << 16
    while size < min(16 * frequent.count(), MOST_FILTER_BITS):
        size *= 2
    words = frequent.selectExpr(f"key & {size - 1}L AS place").groupBy(F.expr("shiftright(place, 6)").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT)))").alias("bits")).toArrow()
    filled = np.zeros(size // 64, "<i8")
    filled[words["word"].to_numpy()] = words["bits"].to_numpy()
    return filled.view("u1")


def count_phrases(chunks: DataFrame, least: int) -> DataFrame:
    """Phrases of 1 to ``LONGEST_PHRASE`` words that occur at least ``least`` times: ``grp``, ``phrase``, ``size``, ``f``.

    No phrase is more frequent than its parts.  So rare words are found first, then rare pairs of
    the other words, and only phrases without any are counted, by their text.
    """
    def single(words: _Words) -> tuple[np.ndarray, np.ndarray]:
        return words.phrases(1)[words.owned], words.weight[words.owned]

    common = _frequent(chunks, least, single)

    def pairs(words: _Words) -> tuple[np.ndarray, np.ndarray]:
        known = passes(common, words.phrases(1))
        chosen = words.owned & (words.left > 1) & known & np.append(known[1:], False)
        return words.phrases(2)[chosen], words.weight[chosen]

    common_pairs = _frequent(chunks, least, pairs)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _in_groups(batches):
            linked = passes(common_pairs, words.phrases(2)) & (words.left > 1)
            chosen = passes(common, words.phrases(1))
            for n in range(1, LONGEST_PHRASE + 1):
                if n > 1:
                    chosen[:len(linked) - n + 2] &= linked[n - 2:]
                    chosen[len(linked) - n + 2:] = False
                yield spelled(words, n, np.flatnonzero(chosen & words.owned))

    def spelled(words: _Words, n: int, places: np.ndarray) -> pa.RecordBatch:
        """Occurrences summed by hash; those whose second hash differs from their group's stay single."""
        keys, check = words.phrases(n)[places], words.phrases(n, 0xC2B2AE3D27D4EB4F)[places]
        _, first, group = np.unique(keys, return_index=True, return_inverse=True)
        other = check != check[first][group] if len(places) else np.zeros(0, bool)
        counts = np.zeros(len(first), "i8")
        np.add.at(counts, group[~other], words.weight[places[~other]])
        at = np.concatenate([places[first], places[other]])
        return pa.RecordBatch.from_pydict({
            "grp": pa.array([words.groups[r] for r in words.row[at]], pa.string()),
            "phrase": pa.array([b" ".join(words.words[i:i + n]).decode() for i in at], pa.string()),
            "size": np.full(len(at), n, "i4"), "f": np.concatenate([counts, words.weight[places[other]]])})

    spelled_out = chunks.mapInArrow(spell, "grp string, phrase string, size int, f long")
    return spelled_out.groupBy("grp", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def mine_collocations(docs: DataFrame, least: int = 100, most_per_group: int = 2000,
                      text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """The strongest phrases of 2 to 5 words in every group of texts.

    Texts are lower-cased from A to Z and cut at ``. , ; : ! ?`` and line breaks; words are what blanks and
    tabs separate.  A phrase that occurs ``a`` times is judged by its weakest cut into two parts, which
    occur ``l`` and ``r`` times among ``n`` words: floor(1000 a n / (l r)), exact at any size; of equal cuts
    the first counts.  Phrases that never occur outside some longer one are left out.

    Null texts count as empty, texts without a group belong to ``und``, other columns are
    ignored, and an empty table gives no phrases.
    Columns: the group, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    docs = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("grp"), F.col(text_col).alias("body"))
    chunks = parse_texts(docs, "body", "grp")
    phrases = staged(count_phrases(chunks, least), "phrases")
    totals = chunks.groupBy("grp").agg(F.sum(F.col("own") * F.col("n")).alias("n"))
    candidates = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))

    inside = F.expr("""flatten(transform(sequence(2, size - 1), k ->
                       transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))""")
    absorbed = candidates.where("size > 2").select("grp", F.explode(inside).alias("phrase"), F.col("f").alias("longer"))
    absorbed = absorbed.groupBy("grp", "phrase").agg(F.max("longer").alias("longer"))
    kept = candidates.join(absorbed, ["grp", "phrase"], "left").where("longer IS NULL OR longer < f")

    k = F.col("k")
    cuts = kept.select("grp", "phrase", F.col("f").alias("a"), "size", "words", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select("grp", "phrase", "a", "k", _part(F.lit(1), k).alias("head"), _part(k + 1, F.col("size") - k).alias("tail"))
    heads = phrases.select("grp", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = phrases.select("grp", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    scored = cuts.join(heads, ["grp", "head"]).join(tails, ["grp", "tail"]).join(totals, "grp").withColumn("score", F.expr(SCORE))
    weakest = scored.groupBy("grp", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("grp").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return weakest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most_per_group).select(
        F.col("grp").alias(group_col), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
