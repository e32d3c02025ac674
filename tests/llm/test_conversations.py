"""Conversation repair against a plain search over all edits.  All messages here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
from functools import lru_cache

import pytest

from busweave.llm import conversations
from busweave.llm.conversations import repair_conversations, report_repairs

COLUMNS = "conv_id long, turn long, role string, text string, audit string, part string"
GROWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults_of(messages: list[tuple]) -> str:
    seen, faults = set(), ""
    for role, text in messages:
        bare = (text or "").strip(" \t\n\v\f\r")
        faults += "b" if not bare else "d" if (role, text) in seen else "n" if bare[-1] in ".!?" else "t"
        seen.add((role, text))
    return faults


def plain_repair(messages: list[tuple]) -> tuple[int, str]:
    """Cost and edits, by trying every edit everywhere."""
    faults = faults_of(messages)

    @lru_cache(maxsize=None)
    def best(i: int, last: str, inserts: int) -> tuple[int, str]:
        options = [(0, "")] if i == len(messages) and last in ("", "a") else []

        def take(cost: int, edit: str, rest: tuple[int, str]) -> None:
            options.append((cost + rest[0], edit + rest[1]))

        for role in "ua":
            if role in GROWS[last] and inserts < 3:
                take(2, "I", best(i, role, inserts + 1))
        if i < len(messages):
            take(3, "D", best(i + 1, last, 0))
            if faults[i] in "nt":
                breaks_off, initial = faults[i] == "t", (messages[i][0] or " ")[0]
                if initial in GROWS[last]:
                    take(breaks_off, "K", best(i + 1, initial, 0))
                for role in "ua":
                    if role in GROWS[last]:
                        take(2 + breaks_off, "R", best(i + 1, role, 0))
        return min(options, default=(10**9, ""))

    return best(0, "", 0)


def made_up(rng: random.Random, n: int) -> list[tuple]:
    roles = ["user", "assistant", "user", "assistant", "system", None]
    return [(rng.choice(roles), rng.choice(["", None, " \n", "Yes.", "No", f"Text {rng.random()}.", f"Cut {rng.random()}"]))
            for _ in range(n)]


@pytest.mark.parametrize("chunk_messages", [2, 1024])
def test_repairs_are_the_cheapest_and_least(spark, monkeypatch, chunk_messages):
    monkeypatch.setattr(conversations, "CHUNK_MESSAGES", chunk_messages)
    rng = random.Random(3)
    texts = {c: made_up(rng, rng.randrange(1, 9)) for c in range(60)} | {60: made_up(rng, 150)}
    rows = [(c, None if i == 0 and c % 5 == 0 else 2 * i, role, text, "clash", "clash")
            for c, messages in texts.items() for i, (role, text) in enumerate(messages)]
    repaired = repair_conversations(spark.createDataFrame(rows, COLUMNS).repartition(3, "turn"))
    reports = {r.conv_id: r for r in report_repairs(repaired).collect()}
    assert len(reports) == len(texts)
    for c, messages in texts.items():
        faults, report = faults_of(messages), reports[c]
        assert (report.cost, report.audit) == plain_repair(messages), c
        assert (report.blank, report.duplicate, report.truncated) == tuple(map(faults.count, "bdt"))
        initials = [(role or " ")[0] for role, _ in messages]
        assert report.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        turns = [r[1] for r in rows if r[0] == c and r[1] is not None]
        assert report.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
    for r in repaired.collect():
        assert all(m.role for m in r.repaired)


def test_repaired_messages_and_digest(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Anyone?"), (1, 1, "user", "Anyone?"), (1, 2, "assistant", "Yes"),
            (2, None, None, " "), (None, 0, "user", "No id."), (None, 1, "assistant", "None.")]
    repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in report_repairs(repaired).collect()}
    assert (found[1].cost, found[1].audit) == (6, "KIKDK")
    assert (found[2].audit, found[2].cost, found[2].gaps) == ("D", 3, 0)
    assert found[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[None].repaired_sha256 == hashlib.sha256(b"user:No id.\nassistant:None.").hexdigest()


def test_no_messages(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert report_repairs(repair_conversations(empty)).count() == 0


def test_a_rerun_stops_where_costs_agree():
    initials, faults = "uaua" * 50, "n" * 200
    guessed = conversations.start_costs(initials, faults, conversations.GUESS)
    rerun = conversations.start_costs(initials, faults, conversations.AT_END, (conversations.GUESS, guessed))
    assert rerun == conversations.start_costs(initials, faults, conversations.AT_END)
