"""Collocations against plain counting over rows built here."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from busweave.llm import collocations
from busweave.llm.collocations import mine_collocations

COLUMNS = "doc_id long, text string, lang string, phrase string, n string, grp string"


def plain_collocations(texts: list[tuple], least: int, most: int) -> list[tuple]:
    counts, total, result = Counter(), Counter(), []
    for text, lang in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    for (lang, *words), a in found.items():
        longer = any(p[0] == lang and len(p) > len(words) + 1 and f >= a
                     and any(list(p[i:i + len(words)]) == words for i in range(1, len(p))) for p, f in found.items())
        if not longer:
            n = total[lang]
            score, _, l, r = min((1000 * a * n // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k,
                                  counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words)))
            result.append((lang, " ".join(words), a, l, r, n, score))
    ranked = []
    for lang in total:
        mine = sorted((r for r in result if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        ranked += [(lang, i, *r[1:]) for i, r in enumerate(mine[:most], 1)]
    return sorted(ranked)


@pytest.mark.parametrize("words_at_once", [50, 1 << 20])
def test_phrases_match_plain_counting(spark, monkeypatch, words_at_once):
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", words_at_once)
    rng = random.Random(5)
    words = ["New", "york", "City", "of", "É", "the\x85x", "a", "b|c", "日本"]
    texts = [(None, "en"), ("", None), (" \t\n", "en"), ("one", "de"), ("a " * 400, "en")]
    for i in range(80):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", " ", ", ", "\r\n"]) for _ in range(rng.randrange(90)))
        texts.append((text + rng.choice(["New York City of a", "", "b|c b|c b|c 日本 É"]), rng.choice(["en", None, "de"])))
    texts += texts[-9:]
    docs = spark.createDataFrame([(i, text, lang, "clash", "clash", "clash") for i, (text, lang) in enumerate(texts)], COLUMNS)
    found = sorted(map(tuple, mine_collocations(docs, least=6, most_per_group=40).collect()))
    assert found == plain_collocations(texts, 6, 40)
    assert len(found) > 60


def test_long_pieces_are_cut_with_overlap():
    words = [str(i).encode() for i in range(500)]
    chunks = list(collocations.cut_piece(words))
    assert len(chunks) > 10 and sum(own for _, own, _ in chunks) == 500
    assert all(len(text.split()) == size == min(own + 4, size) for text, own, size in chunks)


def test_scores_stay_exact_beyond_64_bits(spark):
    a, n, l, r = 499_999_999_999_999, 79_999_999_999_999_999, 900_000_000_000_001, 700_000_000_000_003
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long").selectExpr(f"{collocations.SCORE} AS score")
    assert row.first().score == 1000 * a * n // (l * r)


def test_no_texts(spark):
    assert mine_collocations(spark.createDataFrame([], COLUMNS)).count() == 0
