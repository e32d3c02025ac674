"""Token files: exact round trips of the coding and of whole tables."""

from __future__ import annotations

import numpy as np
import pytest

from busweave.llm import jobs, token_files

RNG = np.random.default_rng(7)
SEQUENCES = {
    "empty": np.zeros(0, "<u8"),
    "zeros": np.zeros(500, "<u8"),
    "every width": RNG.integers(0, 2**63, 5000).astype("<u8") * 2 >> RNG.integers(0, 64, 5000).astype("<u8"),
    "all escaped": np.full(70, 2**64 - 1, "<u8"),
    "limits": np.array([(1 << b) + d for b in range(1, 63) for d in (-1, 0)], "<u8"),
    "token ids": RNG.integers(0, 49_000, 9_999).astype("<u4"),
}


@pytest.mark.parametrize("values", SEQUENCES.values(), ids=SEQUENCES)
def test_blocks_decode_to_their_values(values):
    words, escaped = token_files.encode_block(values)
    assert (token_files.decode_block(words, escaped, len(values)) == values).all()
    assert len(escaped) == (values >= 1 << 60).sum()


def test_words_hold_as_many_ids_as_fit():
    assert len(token_files.encode_block(np.full(40, 1000, "<u4"))[0]) == 7
    assert len(token_files.encode_block(np.full(40, 40_000, "<u4"))[0]) == 14


def test_job_returns_one_row_per_document(spark, sf0001):
    found = jobs.token_file_contents(spark, sf0001)
    assert found.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert found.where("n_tokens < 1").count() == 0
