"""Repair of conversations whose turns are missing, doubled, cut off or under
the wrong role.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn, or nothing at all. Each conversation is aligned with
targets of that form by edit distance: a turn is kept, given another role or
deleted, and empty turns are inserted. The cheapest alignment says what to do.

All targets end in the same alternating roles, so one table, filled from the
last turn to the first, holds the costs for every length at once. Only a band
of it is filled: an alignment that leaves the diagonal by more than its cost
pays for can't be the cheapest. The band starts narrow and is widened to the
cost found until it surely holds the cheapest alignments, ties included.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, CHANGE_ROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, CHANGE_ROLE: 3, DELETE: 4, INSERT: 3}
# Added for a turn that stays although its text breaks off.
UNFINISHED = 3
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
SPACES = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

# Codes of turns: u, a, s or o (any other role), in upper case if the text
# breaks off, and x for a turn that has to go.
GONE = "x"
FAR = 1 << 29
FIRST_LIMIT = 12
# Conversations up to this length are remembered by their codes, as many are alike.
REMEMBERED_TURNS = 40


class _Costs:
    """Cheapest ways to turn the last turns of a conversation into the last
    roles of a target, as far as ``limit`` can pay for.

    Entry ``k`` of row ``i`` stands for the turns from ``i`` on and the
    target's last ``n - i - below + k`` roles. Only every ``stride``-th row is
    kept; the others are filled again when a trace needs them, so memory grows
    with the root of the length.
    """

    def __init__(self, codes: str, limit: int):
        self.codes, self.n = codes, len(codes)
        self.below, width = limit // COST[DELETE] + 1, limit // COST[DELETE] + limit // COST[INSERT] + 3
        self.place = np.arange(width, dtype=np.int32)
        self.stride = isqrt(self.n) + 1
        sizes = self.place - self.below
        row = np.where(sizes < 0, FAR, COST[INSERT] * sizes).astype(np.int32)
        self.marks, self.block = {self.n: row}, {}
        # Cost of the turns from i on if the target still begins with a system turn.
        self.system = np.full(self.n + 1, FAR, np.int64)
        for i in reversed(range(self.n)):
            self.system[i] = self.system[i + 1] + COST[DELETE]
            if codes[i] in "sS":
                self.system[i] = min(self.system[i], row[self.pairs(i + 1)].min(initial=FAR) + UNFINISHED * (codes[i] == "S"))
            row = self._before(row, i)
            if i % self.stride == 0:
                self.marks[i] = row

    def sizes(self, i: int) -> np.ndarray:
        return self.place + (self.n - i - self.below)

    def pairs(self, i: int) -> np.ndarray:
        """Places in row ``i`` of targets of one pair of turns or more."""
        sizes = self.sizes(i)
        return np.flatnonzero((sizes >= 2) & (sizes % 2 == 0))

    def _before(self, after: np.ndarray, i: int) -> np.ndarray:
        """Row ``i`` from row ``i + 1``."""
        code, sizes = self.codes[i], self.sizes(i)
        row = np.append(after[1:], np.int32(FAR)) + COST[DELETE]
        if code != GONE:
            fits = np.where(sizes % 2 == 1, "a", "u") == code.lower()
            row = np.minimum(row, after + np.where(fits, 0, COST[CHANGE_ROLE]) + UNFINISHED * code.isupper())
        row[sizes < 0] = FAR
        slope = COST[INSERT] * self.place
        return np.minimum(np.minimum.accumulate(row - slope) + slope, FAR).astype(np.int32)

    def row(self, i: int) -> np.ndarray:
        if i in self.marks:
            return self.marks[i]
        if i not in self.block:
            start = i // self.stride * self.stride
            end = min(self.n, start + self.stride)
            self.block, row = {}, self.marks[end]
            for j in reversed(range(start, end)):
                self.block[j] = row = self._before(row, j)
        return self.block[i]

    def at(self, i: int, size: int) -> int:
        place = size - (self.n - i - self.below)
        return int(self.row(i)[place]) if 0 <= place < len(self.place) else FAR

    def best(self) -> int:
        return min(self.at(0, 0), int(self.row(0)[self.pairs(0)].min(initial=FAR)), int(self.system[0]))

    def edits(self) -> str:
        """The least of the cheapest edit strings over targets of all lengths.

        Targets that share the edits so far are followed together; they have
        used up the same turns, so each step only compares the next edit.
        """
        left, i, edits = self.best(), 0, []
        sizes = {int(s) for s in self.sizes(0)[self.pairs(0)] if self.at(0, int(s)) == left} | ({0} if self.at(0, 0) == left else set())
        system = self.system[0] == left
        while i < self.n or left:
            if i < self.n:
                after = left - COST[DELETE]
                gone = {s for s in sizes if self.at(i + 1, s) == after}
                system_later = system and self.system[i + 1] == after
                if gone or system_later:
                    edits.append(DELETE)
                    sizes, system, left, i = gone, system_later, after, i + 1
                    continue
            more = {s - 1 for s in sizes if s and self.at(i, s - 1) == left - COST[INSERT]}
            if more:
                edits.append(INSERT)
                sizes, system, left = more, False, left - COST[INSERT]
                continue
            code = self.codes[i]
            left -= UNFINISHED * code.isupper()
            stay = {s - 1 for s in sizes if s and "ua"[s % 2] == code.lower() and self.at(i + 1, s - 1) == left}
            if system and code in "sS":
                row, pairs = self.row(i + 1), self.pairs(i + 1)
                stay |= {int(s) for s in self.sizes(i + 1)[pairs[row[pairs] == left]]}
            if stay:
                edits.append(KEEP)
            else:
                left -= COST[CHANGE_ROLE]
                stay = {s - 1 for s in sizes if s and self.at(i + 1, s - 1) == left}
                edits.append(CHANGE_ROLE)
            sizes, system, i = stay, False, i + 1
        return "".join(edits)


def _cheapest(codes: str) -> tuple[int, str]:
    limit = FIRST_LIMIT
    while (best := (costs := _Costs(codes, limit)).best()) > limit:
        limit = min(best, 2 * limit)
    return best, costs.edits()


_remembered = lru_cache(1 << 14)(_cheapest)


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and edits that turn the coded turns into a sound conversation; of
    equally cheap edit strings the least in ASCII order."""
    return _remembered(codes) if len(codes) <= REMEMBERED_TURNS else _cheapest(codes)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """``(role, text)`` of the repaired conversation."""
    out, rest = [], iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit in (INSERT, CHANGE_ROLE):
            role = ROLES["a" if out and out[-1][0].startswith("u") else "u"]
        if edit != DELETE:
            out.append((role, text))
    return out


def _report(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """Counts, edits and repaired turns of one conversation."""
    seen, codes = set(), []
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        visible = text.rstrip(SPACES)
        fault = ("blank" if not visible else "duplicate" if (role, text) in seen
                 else "truncated" if visible[-1] not in SENTENCE_ENDS else None)
        seen.add((role, text))
        code = role[:1] if role[:1] in ("u", "a", "s") else "o"
        if fault:
            faults[fault] += 1
            code = code.upper() if fault == "truncated" else GONE
        codes.append(code)
    known = {n for n in numbers if n is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a[0][:1] + b[0][:1] not in LEGAL_PAIRS for a, b in zip(turns, turns[1:]))
    cost, edits = cheapest_edits("".join(codes))
    return gaps, *faults.values(), illegal, cost, edits, [{"role": r, "text": t} for r, t in apply_edits(turns, edits)]


REPORT = pa.schema([*[(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
                    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from turns sorted by conversation."""
    current, numbers, turns = None, [], []
    for batch in batches:
        ids, done = batch.column(0), []
        for conversation, number, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if turns and conversation != current:
                done.append((current, *_report(numbers, turns)))
                numbers, turns = [], []
            current = conversation
            numbers.append(number)
            turns.append((role, text))
        schema = REPORT.insert(0, pa.field("conv_id", ids.type))
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
    if turns:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (current, *_report(numbers, turns))))], schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``; other columns are ignored).

    ``gaps``: numbers missing between the first and last turn. ``blank``,
    ``duplicate``, ``truncated``: turns with no visible character, with the role
    and text of an earlier turn, or whose text doesn't end a sentence, each
    turn under the first that holds. ``illegal``: neighbours whose roles don't
    follow each other. ``cost`` and ``audit``: the cheapest repair, one letter
    an edit. ``repaired``: its turns.

    Turns are read by number, those without one first, then by role and text,
    so repeated rows are neighbours. A NULL role or text is one space: such a
    turn has no known role, or is blank. Rows without ``conv_id`` are one
    conversation. An empty table gives no rows. A conversation goes through one
    task as a whole, as it has to fit one row of the result; its table of
    costs takes far less memory than its texts.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    conversation = rows.schema["conv_id"].dataType.simpleString()
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
                .mapInArrow(_reports, f"conv_id {conversation}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                      "cost long, audit string, repaired array<struct<role: string, text: string>>"))
