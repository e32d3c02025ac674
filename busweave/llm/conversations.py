"""Repair of damaged conversations: the cheapest edits that make the roles alternate again.

A repaired conversation is an optional system message followed by pairs of user and
assistant messages, or nothing.  Edits and their costs: Keep 0, Rerole to user or
assistant 2, Delete 3, Insert an empty user or assistant message 2.  Blank and repeated
messages have to go; a message that breaks off costs 1 if it stays.

The search is a Viterbi search over four states (nothing yet, after the system message,
after a user, after an assistant).  It runs in parallel even inside one very long
conversation, which is cut into chunks.  Every chunk computes its costs backwards from a
guessed cost vector at its end.  Fix-up passes then replace each guess by what the next
chunk computed, and rerun a chunk only until its costs differ from the earlier ones by a
constant, because from there on the cheapest edits are the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from busweave.llm.staging import staged

CHUNK_MESSAGES = 1024
CHUNK_CHARS = 1 << 20
WHITE_SPACE = " \t\n\v\f\r"
LEGAL_NEIGHBOURS = ("su", "ua", "au")

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The state that an added message leads to, from each state, and the role it gets.
NEXT = (USER, USER, ASSISTANT, USER)
NEXT_ROLE = ("user", "user", "assistant", "user")
# Costs to a proper end from each state: a missing answer, or a question and an answer, are inserted.
AT_END = (0, 4, 2, 0)
GUESS = (0, 0, 0, 0)

MESSAGES = "array<struct<role: string, text: string>>"
PLACE = "part int, number int"


def kept_state(state: int, initial: str) -> int | None:
    """The state after keeping a message whose role starts with ``initial``, if it may stay there."""
    if state == NOTHING and initial == "s":
        return SYSTEM
    return NEXT[state] if initial == NEXT_ROLE[state][0] else None


@lru_cache(maxsize=None)
def costs_before(after: tuple[int, ...], initial: str, fault: str) -> tuple[int, ...]:
    """Costs from each state to the end, before a message, given those after it; less their minimum.

    Without their common constant few different vectors exist, so nearly every step is a look-up.
    """
    costs = []
    for state in range(4):
        best = 3 + after[state]
        if fault not in "bd":
            kept = kept_state(state, initial)
            stays = [2 + after[NEXT[state]]] + ([after[kept]] if kept is not None else [])
            best = min(best, min(stays) + (fault == "t"))
        costs.append(best)
    user, assistant = min(costs[USER], 2 + costs[ASSISTANT]), min(costs[ASSISTANT], 2 + costs[USER])
    costs = [min(costs[NOTHING], 2 + user), min(costs[SYSTEM], 2 + user), user, assistant]
    return tuple(c - min(costs) for c in costs)


def start_costs(initials: str, faults: str, end: tuple[int, ...],
                earlier: tuple[tuple[int, ...], tuple[int, ...]] | None = None) -> tuple[int, ...]:
    """Costs at a chunk's start, from those at its end.

    ``earlier`` holds the end and start costs of the run before: once both runs agree but
    for a constant, the rest of the chunk, and so its start, is as it was.
    """
    for initial, fault in zip(reversed(initials), reversed(faults)):
        if earlier:
            if earlier[0] == end:
                return earlier[1]
            earlier = costs_before(earlier[0], initial, fault), earlier[1]
        end = costs_before(end, initial, fault)
    return end


def trace(initials: str, faults: str, state: int, end: tuple[int, ...], last: bool) -> tuple[str, int]:
    """The least of the cheapest edits' initials in ASCII order, and the state that they lead to.

    Costs are known but for a constant per place, so the alternatives at a place are compared with each other.
    """
    after = [end]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        after.append(costs_before(after[-1], initial, fault))
    after.reverse()
    edits = []
    for i, (initial, fault) in enumerate(zip(initials, faults)):
        while True:
            options = _edits_at(after[i + 1], initial, fault, state)
            best = min(options.values())
            once, twice = [min(_edits_at(after[i + 1], initial, fault, s).values()) for s in (NEXT[state], NEXT[NEXT[state]])]
            inserted = 2 + min(once, 2 + twice)
            if best <= inserted and (best < inserted or options.get("D") == best):
                break
            edits.append("I")
            state = NEXT[state]
        edit = min(e for e, cost in options.items() if cost == best)
        edits.append(edit)
        state = {"D": state, "K": kept_state(state, initial), "R": NEXT[state]}[edit]
    while last and state in (SYSTEM, USER):
        edits.append("I")
        state = NEXT[state]
    return "".join(edits), state


def _edits_at(after: tuple[int, ...], initial: str, fault: str, state: int) -> dict[str, int]:
    """What each edit of the next message costs from ``state`` to the end."""
    options = {"D": 3 + after[state]}
    if fault not in "bd":
        breaks_off, kept = int(fault == "t"), kept_state(state, initial)
        options["R"] = 2 + breaks_off + after[NEXT[state]]
        if kept is not None:
            options["K"] = breaks_off + after[kept]
    return options


def apply_edits(messages: Iterable[dict], audit: str, state: int) -> list[dict]:
    """The messages that ``audit`` leaves, with their new roles."""
    repaired, rest = [], iter(messages)
    for edit in audit:
        message = {"role": None, "text": ""} if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit == "K":
            state = kept_state(state, message["role"][:1])
        else:
            message = {"role": NEXT_ROLE[state], "text": message["text"]}
            state = NEXT[state]
        repaired.append(message)
    return repaired


def _chunks(messages: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """All messages in order, as rows of at most ``CHUNK_MESSAGES`` neighbours of one conversation.

    Messages are spread by ranges of (conversation, turn, place in the table), so one
    conversation may span any number of tasks.  ``cut`` marks chunks whose conversation
    may go on in another one; these carry the digests of their different messages in ``keys``.
    """
    rows = messages.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), F.col(role_col).alias("role"),
        F.col(text_col).alias("text")).withColumn("line", F.monotonically_increasing_id())
    schema = T.StructType([rows.schema["conv_id"], *T.StructType.fromDDL(
        f"{PLACE}, cut boolean, initials string, faults string, keys array<struct<key: binary, position: int>>, "
        f"first_turn long, last_turn long, n_turns long, messages {MESSAGES}")])

    def chunk(conv_id: object, number: int, cut: bool, held: list[tuple]) -> dict:
        faults, seen = [], {}
        for i, (_, role, text) in enumerate(held):
            bare = (text or "").rstrip(WHITE_SPACE)
            key = (role, text)
            faults.append("b" if not bare else "d" if key in seen else "n" if bare[-1] in ".!?" else "t")
            if bare:
                seen.setdefault(key, i)
        turns = [t for t, _, _ in held if t is not None]
        return {
            "conv_id": conv_id, "part": TaskContext.get().partitionId(), "number": number, "cut": cut,
            "initials": "".join((role or " ")[0] for _, role, _ in held), "faults": "".join(faults),
            "keys": [{"key": hashlib.md5(repr(k).encode()).digest(), "position": i} for k, i in seen.items()] if cut else [],
            "first_turn": turns[0] if turns else None, "last_turn": turns[-1] if turns else None,
            "n_turns": len(set(turns)), "messages": [{"role": role, "text": text} for _, role, text in held]}

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The last conversation is held back, since only the next row tells whether it ends there."""
        ready, held, chars, number, conv_id, continued = [], [], 0, 0, None, True
        arrow = None
        for batch in batches:
            arrow = arrow or pa.schema([pa.field("conv_id", batch.schema.field("conv_id").type), *CHUNK_FIELDS])
            for conv, turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text"))):
                full = len(held) == CHUNK_MESSAGES or chars > CHUNK_CHARS
                if held and (conv != conv_id or full):
                    ready.append(chunk(conv_id, number, continued or conv == conv_id, held))
                    continued, held, chars, number = conv == conv_id, [], 0, number + 1
                conv_id = conv
                held.append((turn, role, text))
                chars += len(text or "")
            yield pa.RecordBatch.from_pylist(ready, arrow)
            ready = []
        if held:
            yield pa.RecordBatch.from_pylist([chunk(conv_id, number, True, held)], arrow)

    ordered = rows.repartitionByRange("conv_id", "turn", "line").sortWithinPartitions("conv_id", "turn", "line")
    return staged(ordered.drop("line").mapInArrow(gather, schema), "conversation_chunks")


CHUNK_FIELDS = [
    ("part", pa.int32()), ("number", pa.int32()), ("cut", pa.bool_()), ("initials", pa.string()), ("faults", pa.string()),
    ("keys", pa.list_(pa.struct([("key", pa.binary()), ("position", pa.int32())]))), ("first_turn", pa.int64()),
    ("last_turn", pa.int64()), ("n_turns", pa.int64()),
    ("messages", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]


def _with_repeats(faults: str, repeats: list[int] | None) -> str:
    """``faults`` with the messages at ``repeats`` marked as repeated."""
    marks = list(faults)
    for i in repeats or []:
        marks[i] = "d"
    return "".join(marks)


def _entries(chunks: DataFrame) -> DataFrame:
    """For every cut chunk: its repeats of earlier chunks' messages, costs at its end, and the state it starts in.

    Works on one letter a message and a few numbers a chunk; chunks that hold whole conversations take no part.
    """
    cut = chunks.where("cut")
    in_order = Window.partitionBy("conv_id").orderBy("part", "number")
    keys = cut.select("conv_id", "part", "number", F.inline("keys"))
    earlier = Window.partitionBy("conv_id", "key").orderBy("part", "number")
    repeats = keys.withColumn("n", F.row_number().over(earlier)).where("n > 1").groupBy("part", "number").agg(
        F.collect_list("position").alias("repeats"))
    at_end = F.array(*map(F.lit, AT_END))
    chain = cut.select("conv_id", "part", "number", "initials", "faults").join(repeats, ["part", "number"], "left").select(
        "conv_id", "part", "number", "initials", "faults", "repeats",
        F.lead("part").over(in_order).isNull().alias("last"),
        F.lit(None).cast("array<int>").alias("end"), F.lit(None).cast("array<int>").alias("start"))
    chain = chain.withColumn("next_end", F.when(F.col("last"), at_end).otherwise(F.array(*map(F.lit, GUESS))))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for r in rows:
                earlier_run = (tuple(r["end"]), tuple(r["start"])) if r["end"] else None
                end = tuple(r["next_end"])
                if not earlier_run or earlier_run[0] != end:
                    r["start"] = start_costs(r["initials"], _with_repeats(r["faults"], r["repeats"]), end, earlier_run)
                r["end"] = end
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    passes = 0
    while True:
        solved = staged(chain.mapInArrow(solve, chain.schema), f"conversation_costs_{passes}")
        chain = solved.withColumn("next_end", F.when(F.col("last"), at_end).otherwise(F.lead("start").over(in_order)))
        if chain.where("next_end != end").isEmpty():
            break
        passes += 1

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exits = [[trace(r["initials"], _with_repeats(r["faults"], r["repeats"]), state, tuple(r["end"]), False)[1]
                      for state in range(4)] for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(exits, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "exits"])

    def stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, state = None, NOTHING
        for batch in batches:
            entries = []
            for conv, exits in zip(batch["conv_id"].to_pylist(), batch["exits"].to_pylist()):
                state = state if conv == conv_id else NOTHING
                entries.append(state)
                conv_id, state = conv, exits[state]
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in ("part", "number", "repeats", "end", "last")] + [pa.array(entries, pa.int32())],
                ["part", "number", "repeats", "end", "last", "entry"])

    columns = solved.select("conv_id", "part", "number", "initials", "faults", "repeats", "end", "last")
    exits = columns.mapInArrow(follow, T.StructType(columns.schema.fields + [T.StructField("exits", T.ArrayType(T.IntegerType()))]))
    return staged(
        exits.select("conv_id", "part", "number", "repeats", "end", "last", "exits").repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "number")
        .mapInArrow(stitch, f"{PLACE}, repeats array<int>, end array<int>, last boolean, entry int"), "conversation_entries")


def repair_conversations(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Repair every conversation at the least cost; one row per chunk of neighbouring messages.

    Messages are taken by turn, nulls first, and in the table's order where turns are
    equal.  Null roles fit nowhere and are reassigned; null, empty and white-space texts are blank.
    Rows without a conversation id form a conversation of their own.  Other columns
    are ignored; an empty table gives no rows.

    Columns: ``conv_id``, ``part`` and ``number`` (the order of a conversation's chunks),
    ``initials`` and ``faults`` (a letter a message: blank, duplicate, truncated or none),
    ``first_turn``, ``last_turn``, ``n_turns``, ``audit`` (initials of the edits) and ``repaired`` (messages).
    """
    chunks = _chunks(messages, conv_col, turn_col, role_col, text_col)
    placed = chunks.drop("keys", "cut").join(_entries(chunks), ["part", "number"], "left")
    kept = ["conv_id", "part", "number", "initials", "first_turn", "last_turn", "n_turns"]
    schema = T.StructType([placed.schema[c] for c in kept] + T.StructType.fromDDL(
        f"faults string, audit string, repaired {MESSAGES}").fields)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            faults, audits, repaired = [], [], []
            for r in batch.drop_columns(["conv_id"]).to_pylist():
                whole = r["entry"] is None
                state, end = (NOTHING, AT_END) if whole else (r["entry"], tuple(r["end"]))
                faults.append(_with_repeats(r["faults"], r["repeats"]))
                audits.append(trace(r["initials"], faults[-1], state, end, whole or r["last"])[0])
                repaired.append(apply_edits(r["messages"], audits[-1], state))
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in kept] + [pa.array(faults, pa.string()), pa.array(audits, pa.string()),
                                            pa.array(repaired, dict(CHUNK_FIELDS)["messages"])],
                [*kept, "faults", "audit", "repaired"])

    return placed.mapInArrow(repair, schema)


REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def report_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the repair's cost and edits, and a digest of what it became.

    ``gaps`` counts missing turns, ``illegal`` neighbours whose roles may not follow each other.  The digest
    covers the repaired ``role:text`` lines.  Chunks pass by in order, so memory holds one of them and the audit.
    """
    schema = T.StructType([repaired.schema["conv_id"], *T.StructType.fromDDL(REPORT)])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, arrow = None, None
        for batch in batches:
            arrow = pa.schema([batch.schema.field("conv_id")] + [
                (f.name, pa.string() if f.dataType == T.StringType() else pa.int64()) for f in schema.fields[1:]])
            done = []
            for r in batch.to_pylist():
                if current is None or current.conv_id != r["conv_id"]:
                    done += [current.row()] if current else []
                    current = _Report(r["conv_id"])
                current.add(r)
            yield pa.RecordBatch.from_pylist(done, arrow)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], arrow)

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number").mapInArrow(report, schema)


class _Report:
    """Running figures of one conversation."""

    def __init__(self, conv_id: object):
        self.conv_id, self.digest, self.audit = conv_id, hashlib.sha256(), []
        self.first_turn = self.last_turn = None
        self.n_turns = self.illegal = self.cost = self.n_repaired = 0
        self.faults = dict.fromkeys("bdtn", 0)
        self.last_initial = ""

    def add(self, chunk: dict) -> None:
        if chunk["first_turn"] is not None:
            self.n_turns += chunk["n_turns"] - (chunk["first_turn"] == self.last_turn)
            self.first_turn = chunk["first_turn"] if self.first_turn is None else self.first_turn
            self.last_turn = chunk["last_turn"]
        initials = self.last_initial + chunk["initials"]
        self.illegal += sum(a + b not in LEGAL_NEIGHBOURS for a, b in zip(initials, initials[1:]))
        self.last_initial = initials[-1]
        for fault in self.faults:
            self.faults[fault] += chunk["faults"].count(fault)
        edits = [e for e in chunk["audit"] if e != "I"]
        self.cost += 3 * edits.count("D") + 2 * (edits.count("R") + len(chunk["audit"]) - len(edits))
        self.cost += sum(e != "D" and fault == "t" for e, fault in zip(edits, chunk["faults"]))
        self.audit.append(chunk["audit"])
        for message in chunk["repaired"]:
            line = f"{message['role']}:{message['text']}"
            self.digest.update((line if not self.n_repaired else "\n" + line).encode())
            self.n_repaired += 1

    def row(self) -> dict:
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.n_turns
        return {"conv_id": self.conv_id, "gaps": gaps, "blank": self.faults["b"], "duplicate": self.faults["d"],
                "truncated": self.faults["t"], "illegal": self.illegal, "cost": self.cost,
                "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}
