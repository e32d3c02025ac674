"""Byte-level BPE as a tree reduction: halves are encoded apart and joined at the seam."""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from busweave.llm.batches import extended, kept_in_worker, with_columns

# The split pattern that belongs to the published rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 6
# Entries take about 150 bytes, so the four caches of a worker stay under 150 MB together.
CACHED_PIECES = 400_000
CACHED_SEAMS = 150_000
DOUBLE_SPACE = regex.compile(r"\s\s")


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks by token bytes, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class TreeBPE:
    """Encodes bytes by merging encodings of halves.

    A token sequence is the BPE encoding of its bytes exactly when every two
    neighbours re-encode to themselves.  Inside each half that holds already, so a
    join re-encodes a window around the seam and widens it until both of its
    outer borders hold too; nothing outside the window can change.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.stable: dict[tuple[int, int], bool] = {}
        self.leaves: dict[bytes, list[int]] = {}

    def leaf(self, data: bytes) -> list[int]:
        """The encoding of a short string; the same few syllables come again and again."""
        known = self.leaves.get(data)
        if known is None:
            if len(self.leaves) >= CACHED_SEAMS:
                self.leaves.clear()
            known = self.leaves[data] = self.merge(data)
        return known

    def merge(self, data: bytes) -> list[int]:
        """Merge the lowest-ranked neighbours until none is left."""
        ranks, none = self.ranks, 1 << 60
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [ranks.get(data[i:i + 2], none) for i in range(len(data) - 1)]
        while pairs and (best := min(pairs)) < none:
            i = pairs.index(best)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        return [ranks[p] for p in parts]

    def holds(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens re-encode to themselves."""
        known = self.stable.get((left, right))
        if known is None:
            if len(self.stable) >= CACHED_SEAMS:
                self.stable.clear()
            known = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
            self.stable[left, right] = known
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring encoded strings taken together."""
        if not left or not right or self.holds(left[-1], right[0]):
            return left + right
        a = b = 1
        while True:
            a, b = min(a, len(left)), min(b, len(right))
            window = self.leaf(b"".join(self.tokens[t] for t in left[len(left) - a:] + right[:b]))
            left_holds = a == len(left) or self.holds(left[-a - 1], window[0])
            right_holds = b == len(right) or self.holds(window[-1], right[b])
            if left_holds and right_holds:
                return left[:len(left) - a] + window + right[b:]
            a, b = a if left_holds else 2 * a, b if right_holds else 2 * b

    def encode(self, data: bytes) -> list[int]:
        """Token ids of one piece; a piece that is itself a token is that token."""
        if data in self.ranks:
            return [self.ranks[data]]
        return self.reduce(data)

    def reduce(self, data: bytes) -> list[int]:
        if len(data) <= LEAF_BYTES:
            return self.leaf(data)
        middle = len(data) // 2
        left, right = self.reduce(data[:middle]), self.reduce(data[middle:])
        if self.stable.get((left[-1], right[0])):
            return left + right
        return self.join(left, right)

    def decode(self, ids: bytes) -> bytes:
        """Bytes of a token sequence (little-endian 32-bit ids): concatenation is the tree's other monoid."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Pieces(dict):
    """Encoded ids (little-endian 32-bit) of text pieces, computed when first asked for."""

    def __init__(self, bpe: TreeBPE, pattern: str):
        super().__init__()
        self.bpe, self.find = bpe, regex.compile(pattern).findall
        self.matches: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        pieces = self.find(text)
        # Most parts are one match; these are kept here alone.
        encoded = self[text] = b"".join(map(self.match, pieces)) if len(pieces) > 1 else self.encoded(text)
        return encoded

    def document(self, text: str) -> bytes:
        """Encoded ids of a whole text.

        Where no two white-space characters meet, every space starts a new match of the
        split pattern, so the text can be cut before spaces and its parts looked up.
        """
        if len(self) + len(self.matches) > CACHED_PIECES:
            self.clear()
            self.matches.clear()
        if DOUBLE_SPACE.search(text):
            return b"".join(map(self.match, self.find(text)))
        first, *rest = text.split(" ")
        return b"".join([self[first], *[self[" " + p] for p in rest]])

    def match(self, piece: str) -> bytes:
        """Encoded ids of one match of the pattern, which must not be split again."""
        known = self.matches.get(piece)
        if known is None:
            known = self.matches[piece] = self.encoded(piece)
        return known

    def encoded(self, piece: str) -> bytes:
        ids = self.bpe.encode(piece.encode("utf-8"))
        return struct.pack(f"<{len(ids)}I", *ids)


def _in_worker(content: bytes, pattern: str) -> _Pieces:
    return kept_in_worker(("pieces", content, pattern), lambda: _Pieces(TreeBPE(parse_ranks(content)), pattern))


def encode_documents(docs: DataFrame, ranks_path: str, text_col: str = "text", pattern: str = SPLIT_PATTERN,
                     decode: bool = False) -> DataFrame:
    """Every row with ``ids`` (binary, little-endian unsigned 32-bit) and ``n_tokens`` added.

    With ``decode`` the ids are also decoded again, in the same pass, to ``decoded`` (binary).
    Null text counts as empty and gives no tokens.  Texts of any length are encoded
    whole: a piece is split in halves until it is short, so the work is close to
    linear in its length.  An empty table gives an empty result; columns named
    like a new one are replaced.
    """
    with open(ranks_path, "rb") as f:
        content = f.read()
    added = "ids binary, n_tokens long" + (", decoded binary" if decode else "")
    docs = docs.drop("ids", "n_tokens", *(["decoded"] if decode else []))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _in_worker(content, pattern)
        for batch in batches:
            ids = [pieces.document(t.as_py() or "") for t in batch[text_col]]
            columns = {"ids": pa.array(ids, pa.binary()), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64())}
            if decode:
                columns["decoded"] = pa.array(map(pieces.bpe.decode, ids), pa.binary())
            yield with_columns(batch, **columns)

    return docs.mapInArrow(encode, extended(docs, added))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Every row with ``decoded`` (binary) added: the bytes that its ``ids`` stand for."""
    with open(ranks_path, "rb") as f:
        content = f.read()
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _in_worker(content, SPLIT_PATTERN).bpe
        for batch in batches:
            decoded = [bpe.decode(x.as_py() or b"") for x in batch["ids"]]
            yield with_columns(batch, decoded=pa.array(decoded, pa.binary()))

    return encoded.mapInArrow(decode, extended(encoded, "decoded binary"))
