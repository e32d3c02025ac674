"""Concatenate-and-cut packing of tokenised documents into fixed-length sequences."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from busweave.llm.batches import kept_in_worker
from busweave.llm.staging import staged

# About 70 MB in each worker; half as many would cost half as much time again.
CACHED_WORDS = 600_000
# Python's str.split() also cuts at these four control characters, which are no white space in Unicode.
SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")


def _byte_signs() -> dict[int, str]:
    """Byte-level vocabularies write visible Latin-1 characters as themselves and the other bytes from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordIds(dict):
    """Token ids (little-endian 32-bit) by white-space-delimited word.

    The vocabulary's split pattern drops white space and no match spans it, so a
    text's ids are its words' ids in a row.  A word is normalised and split as the
    vocabulary file says; its pieces, far fewer than the words, are encoded once.
    A purely alphabetic word is its own piece and kept once.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.normalise, self.encode = self.tokenizer.normalizer.normalize_str, self.tokenizer.model.tokenize
        split = json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"][0]
        self.pieces_of = regex.compile(split["pattern"]["Regex"]).findall
        self.signs, self.pieces = _byte_signs(), {}

    def __missing__(self, word: str) -> bytes:
        if word.isascii():
            text = word.lower()
            if text.isalpha():
                ids = self.encoded(text) if text == word else self[text]
            else:
                ids = b"".join(map(self.piece, self.pieces_of(text)))
        else:
            ids = b"".join(map(self.piece, self.pieces_of(self.normalise(word))))
        self[word] = ids
        return ids

    def piece(self, text: str) -> bytes:
        if text.isascii() and text.isalpha():
            return self[text]
        known = self.pieces.get(text)
        if known is None:
            signs = text if text.isascii() and text.isprintable() else text.encode("utf-8").decode("latin-1").translate(self.signs)
            known = self.pieces[text] = self.encoded(signs)
        return known

    def encoded(self, signs: str) -> bytes:
        ids = [token.id for token in self.encode(signs)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def document(self, text: str) -> bytes:
        if SEPARATOR_CONTROLS.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(self) + len(self.pieces) > CACHED_WORDS:
            self.clear()
            self.pieces.clear()
        return b"".join(map(self.__getitem__, text.split()))


def tokenise_documents(docs: DataFrame, tokenizer_path: str, end_id: int,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """First pass: each document's ids, ended by ``end_id``, with its place in its task's token stream.

    Columns: ``doc_id``, ``part`` (task), ``part_start`` (ids before it in that task),
    ``doc_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit).
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("body"))
    end = np.array([end_id], dtype="<u4").tobytes()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept_in_worker(("word ids", tokenizer_json), lambda: WordIds(tokenizer_json))
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [words.document(t or "") + end for t in batch["body"].to_pylist()]
            sizes = np.array([len(x) // 4 for x in ids], dtype="int64")
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "part": np.full(len(ids), part, "int32"), "part_start": starts,
                "doc_tokens": sizes, "ids": pa.array(ids, pa.binary())})

    return rows.mapInArrow(tokenise, "doc_id long, part int, part_start long, doc_tokens long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, sequence_length: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the documents' joint token stream into windows of ``sequence_length``; one row per piece.

    The first pass tokenises once and writes the ids.  Prefix sums over the tasks'
    token totals (one row per task, so they travel to the tokens) turn each document's place in its task into its
    place in the whole stream, so the second pass cuts windows without moving or
    sorting any tokens.  A window that spans two documents or two tasks is made of
    pieces from both, which carry the same ``sequence_id``.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids`` (binary).  Only the last
    sequence can be short.  Null and empty texts are a lone ``end_id``; rows with a
    repeated or null id are packed like any other; an empty table gives no pieces.
    """
    tokens = staged(tokenise_documents(docs, tokenizer_path, end_id, id_col, text_col), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_offset"))
    placed = tokens.join(F.broadcast(offsets), "part").withColumn("position", F.col("part_offset") + F.col("part_start"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, size = batch["position"].to_numpy(), batch["doc_tokens"].to_numpy()
            first, last = position // sequence_length, (position + size - 1) // sequence_length
            pieces = last - first + 1
            row = np.repeat(np.arange(len(batch)), pieces)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = np.maximum(sequence * sequence_length, position[row])
            end = np.minimum((sequence + 1) * sequence_length, (position + size)[row])
            start, ids = begin - position[row], batch["ids"].to_pylist()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(pa.array(row)), "start": start, "length": end - begin,
                "doc_tokens": size[row], "sequence_id": sequence, "offset": begin - sequence * sequence_length,
                "ids": pa.array([ids[r][4 * s:4 * (s + n)] for r, s, n in zip(row, start, end - begin)], pa.binary()),
            })

    return placed.select("doc_id", "position", "doc_tokens", "ids").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Join pieces to whole sequences: ``sequence_id``, ``doc_ids``, ``n_tokens``, ``token_ids`` (array of int).

    A group holds at most one sequence's tokens, whatever the size of the corpus.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(b"".join(parts), dtype="<i4") for parts in batch["pieces"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "sequence_id": batch["sequence_id"], "doc_ids": batch["doc_ids"],
                "n_tokens": pa.array([len(x) for x in ids], pa.int32()),
                "token_ids": pa.array(ids, pa.list_(pa.int32()))})

    grouped = pieces.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("pieces"))
    return grouped.select("sequence_id", F.col("pieces.doc_id").alias("doc_ids"),
                          F.col("pieces.ids").alias("pieces")).mapInArrow(
        join, "sequence_id long, doc_ids array<bigint>, n_tokens int, token_ids array<int>")
