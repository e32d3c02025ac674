"""Token-id files: Simple-8b words in blocks, written in document order and decoded with numpy.

A file holds blocks of token ids followed by a footer.  Every 64-bit word of a
block starts with a 4-bit selector that says how many ids share its other 60 bits:

    selector   0   1   2   3   4   5   6   7   8   9  10  11  12  13   14      15
    ids       60  30  20  15  12  10   8   7   6   5   4   3   2   1   60  escape
    bits       1   2   3   4   5   6   7   8  10  12  15  20  30  60   0

An escape's payload numbers an entry of the block's list of values that need more
than 60 bits.  The footer holds every block's place and id count, and the
documents' keys and lengths, so any block can be read and decoded on its own.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from busweave.llm.batches import kept_in_worker
from busweave.llm.packing import WordIds
from busweave.llm.staging import staged

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 60, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0, 60])
ESCAPE, PAYLOAD = 15, np.uint64((1 << 60) - 1)
BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 23
MAGIC = b"TOKENS8B"

INDEX = ("part int, file_number int, path string, n_documents long, n_tokens long, "
         "footer_start long, footer_bytes long")


def encode_block(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of unsigned 64-bit ``values``, and the values that had to be escaped.

    Each word takes as many of the next values as fit.  Which selector fits at a
    place is found for all places at once; a walk then visits the places where words start.
    """
    n = len(values)
    values = np.concatenate([values.astype("<u8"), np.zeros(60, "<u8")])
    wide = values > PAYLOAD
    escaped = values[wide]
    payloads = values.copy()
    payloads[wide] = np.arange(len(escaped), dtype="<u8")
    selector = np.where(wide[:n], ESCAPE, 13).astype("u1")
    largest = int(values.max())
    for s in [12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1, 0, 14]:
        if largest >> int(BITS[s]) == 0:
            selector[:] = s
            continue
        too_wide = np.zeros(len(values) + 1, "int32")
        np.cumsum(values >= np.uint64(1 << int(BITS[s])), out=too_wide[1:])
        fits = too_wide[COUNTS[s]:COUNTS[s] + n] == too_wide[:n]
        if not fits.any():
            break  # the selectors that follow ask for more
        np.putmask(selector, fits, s)
    step, starts, at = COUNTS.astype("u1")[selector].tobytes(), [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts, dtype="int64")
    chosen = selector[starts]
    words = chosen.astype("<u8") << np.uint64(60)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        for i in range(COUNTS[s] if BITS[s] else 0):
            words[rows] |= payloads[starts[rows] + i] << np.uint64(BITS[s] * i)
    return words, escaped


def decode_block(words: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``encode_block`` packed."""
    selector = (words >> np.uint64(60)).astype("int64")
    sizes = COUNTS[selector]
    starts = np.cumsum(sizes) - sizes
    values = np.zeros(int(sizes.sum()), "<u8")
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        if s == ESCAPE:
            values[starts[rows]] = escaped[(words[rows] & PAYLOAD).astype("int64")]
        elif BITS[s]:
            mask = np.uint64((1 << int(BITS[s])) - 1)
            for i in range(COUNTS[s]):
                values[starts[rows] + i] = (words[rows] >> np.uint64(BITS[s] * i)) & mask
    return values[:n]


class _FileWriter:
    """Collects documents and writes them as one file."""

    def __init__(self):
        self.blocks, self.pending, self.n_pending, self.n_tokens = [], [], 0, 0
        self.keys, self.lengths, self.body, self.size = [], [], [MAGIC], len(MAGIC)

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self.keys.append(key)
        self.lengths.append(len(ids))
        self.pending.append(ids)
        self.n_pending += len(ids)
        self.n_tokens += len(ids)
        if self.n_pending >= BLOCK_IDS:
            self.flush()

    def flush(self) -> None:
        values = np.concatenate(self.pending) if self.pending else np.empty(0, "<u4")
        for at in range(0, len(values), BLOCK_IDS):
            part = values[at:at + BLOCK_IDS]
            words, escaped = encode_block(part)
            self.blocks.append((self.size, len(words), len(escaped), len(part)))
            self.body += [words.tobytes(), escaped.tobytes()]
            self.size += 8 * (len(words) + len(escaped))
        self.pending, self.n_pending = [], 0

    def write(self, folder: str, name: str) -> dict:
        """Write the file and return its row of the index."""
        self.flush()
        known = np.array([k is not None for k in self.keys], "u1")
        keys = np.array([k or 0 for k in self.keys], "<i8")
        footer = b"".join([
            struct.pack("<QQ", len(self.blocks), len(self.keys)), np.array(self.blocks, "<i8").tobytes(),
            keys.tobytes(), np.array(self.lengths, "<i8").tobytes(), known.tobytes()])
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}") as out:
            for piece in [*self.body, footer, struct.pack("<Q", len(footer)), MAGIC]:
                out.write(piece)
        return {"path": f"{folder}/{name}", "n_documents": len(self.keys), "n_tokens": self.n_tokens,
                "footer_start": self.size, "footer_bytes": len(footer)}


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all documents, in ascending order of their ids, into files under ``folder``; returns their index.

    Texts are spread over tasks by ranges of ids and sorted there; each task writes
    files of about ``FILE_IDS`` ids (a longer document stays in one file).  File names are
    unique to the attempt that writes them and the index, itself a table that Spark commits, lists
    only files of attempts that succeeded, so lost executors leave nothing wrong behind.

    Null and empty texts are a lone ``end_id``.  Rows without an id come first; rows
    that share one are ordered by text.  An empty table gives an empty index.
    Index columns: ``part`` and ``file_number`` (the files' order), ``path``,
    ``n_documents``, ``n_tokens``, ``footer_start``, ``footer_bytes``.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    end = np.array([end_id], dtype="<u4").tobytes()
    folder = folder if ":/" in folder else f"file://{folder}"
    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("body"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept_in_worker(("word ids", tokenizer_json), lambda: WordIds(tokenizer_json))
        part, written, writer = TaskContext.get().partitionId(), 0, _FileWriter()

        def finished() -> pa.RecordBatch:
            entry = writer.write(folder, f"{part:06d}-{written:04d}-{uuid.uuid4().hex}.tokens")
            row = {"part": part, "file_number": written} | entry
            return pa.RecordBatch.from_pylist([row], pa.schema(
                [("part", pa.int32()), ("file_number", pa.int32()), ("path", pa.string())]
                + [(c, pa.int64()) for c in ("n_documents", "n_tokens", "footer_start", "footer_bytes")]))

        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["body"]):
                writer.add(key, np.frombuffer(words.document(text.as_py() or "") + end, "<u4"))
                if writer.n_tokens >= FILE_IDS:
                    yield finished()
                    writer, written = _FileWriter(), written + 1
        if writer.keys:
            yield finished()

    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "body")
    return staged(ordered.mapInArrow(write, INDEX), "token_file_index")


def read_token_files(index: DataFrame) -> DataFrame:
    """The documents of the files that ``index`` lists.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (binary, little-endian unsigned 32-bit).  Starts come from prefix sums over
    the files' totals, one row per file.  A task holds one block and one document at a time.
    """
    before = Window.orderBy("part", "file_number").rowsBetween(Window.unboundedPreceding, -1)
    files = index.withColumn("file_start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(file["path"])
                with store.open_input_file(path) as source:
                    yield from _documents(source, file)

    return files.repartition(max(1, index.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def _documents(source: pa.NativeFile, file: dict) -> Iterator[pa.RecordBatch]:
    """The documents of one open file, in batches of about one block."""
    footer = source.read_at(file["footer_bytes"], file["footer_start"])
    n_blocks, n_docs = struct.unpack_from("<QQ", footer)
    blocks = np.frombuffer(footer, "<i8", 4 * n_blocks, 16).reshape(-1, 4)
    keys = np.frombuffer(footer, "<i8", n_docs, 16 + 32 * n_blocks)
    lengths = np.frombuffer(footer, "<i8", n_docs, 16 + 32 * n_blocks + 8 * n_docs)
    known = np.frombuffer(footer, "u1", n_docs, 16 + 32 * n_blocks + 16 * n_docs)
    ends = np.cumsum(lengths)
    done, held, held_from = 0, b"", 0
    for at, n_words, n_escaped, n in blocks.tolist():
        data = np.frombuffer(source.read_at(8 * (n_words + n_escaped), at), "<u8")
        held += decode_block(data[:n_words], data[n_words:], n).astype("<u4").tobytes()
        whole = int(np.searchsorted(ends, held_from + len(held) // 4, side="right"))
        if whole == done:
            continue
        begin = ends[done:whole] - lengths[done:whole]
        cuts = [4 * (b - held_from) for b in [*begin.tolist(), int(ends[whole - 1])]]
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(keys[done:whole], mask=known[done:whole] == 0), "start": file["file_start"] + begin,
            "n_tokens": lengths[done:whole], "ids": pa.array([held[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())})
        held, held_from, done = held[cuts[-1]:], int(ends[whole - 1]), whole
