"""Repairing the turn structure of conversations with the fewest, cheapest edits.

A conversation should be an optional system turn followed by pairs of a user and
an assistant turn.  Blank and repeated turns must go; other turns may be kept,
given another role or deleted, and empty turns may be inserted.  Dynamic
programming finds the cheapest edits over four states: what the next turn may be
at the start, after a system turn, after a user turn and after an assistant turn.

Turns are dealt by conversation, sorted from the last turn to the first, and read
as a stream.  The stream carries the least cost from each state to the end, and
notes one byte per turn: the best edit in each state.  Read from the first turn
on, these notes give the edits directly, in alphabetical order of equally cheap
ones.  Turns and notes of a very long conversation are spilled to a temporary file
of the task and read back once, so memory does not grow with its texts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from hashlib import sha256
from tempfile import TemporaryFile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

# Costs of edits, and of keeping a turn that breaks off in mid-sentence.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# Edits in alphabetical order, so that the smallest number wins a tie.
EDITS = "DIKR"
_DELETE, _INSERT, _KEEP, _REROLE = range(4)

# States: at the start, after a system, a user and an assistant turn.  What an inserted or
# changed turn becomes in each, and the state it leads to.
_START = 0
_NEXT_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (2, 2, 3, 2)
# Where a turn that is kept leads, by state and first letter of its role.
_KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# At the end: cost of completing the last pair.
_END_COST = (0, 2 * INSERT, INSERT, 0)

# Characters of text kept in memory for a conversation before turns are spilled.
SPILL_CHARS = 8_000_000

REPORT_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, repaired_sha256 string")
TURN_SCHEMA = "conv_id long, position long, edit string, role string, text string"


class _Backwards:
    """Items to be read back from the last to the first; spilled to a file when their texts grow large."""

    def __init__(self, limit: int):
        self.limit, self.chars, self.items = limit, 0, []
        self.file, self.starts = None, []

    def append(self, item: tuple, chars: int) -> None:
        self.items.append(item)
        self.chars += chars + 100
        if self.chars > self.limit:
            self.file = self.file or TemporaryFile()
            self.starts.append(self.file.tell())
            pickle.dump(self.items, self.file)
            self.items, self.chars = [], 0

    def __iter__(self) -> Iterator[tuple]:
        yield from reversed(self.items)
        for start in reversed(self.starts):
            self.file.seek(start)
            yield from reversed(pickle.load(self.file))
        if self.file:
            self.file.close()


class Repair:
    """One conversation, read from its last turn to its first."""

    def __init__(self, spill_chars: int = SPILL_CHARS):
        self.turns = _Backwards(spill_chars)
        self.costs = _END_COST
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = 0
        self.following = None

    def add(self, role: str, text: str, repeated: bool) -> None:
        """Take the turn before those already given; ``repeated`` says whether an earlier turn equals it."""
        said = text.rstrip(WHITE_SPACE)
        fault = ("blank" if not said else "duplicate" if repeated
                 else "truncated" if said[-1] not in SENTENCE_ENDS else None)
        if fault:
            self.faults[fault] += 1
        initial = role[:1]
        if self.following is not None and initial + self.following not in ("su", "ua", "au"):
            self.illegal += 1
        self.following = initial

        after, best = self.costs, []
        extra = TRUNCATED if fault == "truncated" else 0
        for state in range(4):
            options = [(DELETE + after[state], _DELETE)]
            if fault not in ("blank", "duplicate"):
                options.append((REROLE + extra + after[_NEXT_STATE[state]], _REROLE))
                if initial in _KEPT[state]:
                    options.append((extra + after[_KEPT[state][initial]], _KEEP))
            best.append(min(options))
        for state in (2, 3, 0, 1):      # the first of these are where insertions lead
            best[state] = min(best[state], (INSERT + best[_NEXT_STATE[state]][0], _INSERT))
        self.costs = [cost for cost, _ in best]
        notes = sum(edit << 2 * state for state, (_, edit) in enumerate(best))
        self.turns.append((notes, role, text), len(role) + len(text))

    @property
    def cost(self) -> int:
        return self.costs[_START]

    def edits(self) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) from the first turn on; deleted turns are among them.  Can be read once."""
        state = _START
        for notes, role, text in self.turns:
            while (edit := notes >> 2 * state & 3) == _INSERT:
                yield EDITS[_INSERT], _NEXT_ROLE[state], ""
                state = _NEXT_STATE[state]
            if edit == _KEEP:
                state = _KEPT[state][role[:1]]
            elif edit == _REROLE:
                role, state = _NEXT_ROLE[state], _NEXT_STATE[state]
            yield EDITS[edit], role, text
        while _END_COST[state]:
            yield EDITS[_INSERT], _NEXT_ROLE[state], ""
            state = _NEXT_STATE[state]


def _conversations(batches: Iterable[pd.DataFrame], spill_chars: int) -> Iterator[tuple[int | None, int, Repair]]:
    """Id, gaps in the numbering and repair of each conversation of a sorted stream."""
    conversation = repair = held = None
    numbers = highest = lowest = 0

    def done():
        repair.add(*held[2:])
        return conversation[1] if conversation[0] else None, highest - lowest + 1 - numbers if numbers else 0, repair

    for batch in batches:
        for known, conv_id, numbered, turn, role, text, again in zip(*[batch[c].tolist() for c in batch.columns]):
            if (known, conv_id) != conversation:
                if conversation is not None:
                    yield done()
                conversation, repair, held, numbers = (known, conv_id), Repair(spill_chars), None, 0
            if held is not None:
                # Equal rows of one turn are neighbours, and all but the first of them repeat it.
                repair.add(*held[2:4], held[4] or held[:4] == (numbered, turn, role, text))
            held = (numbered, turn, role, text, again)
            if numbered:
                highest = turn if not numbers else highest
                numbers += not numbers or turn != lowest
                lowest = turn
    if conversation is not None:
        yield done()


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """Turns dealt by conversation from last to first, with a mark on those that an earlier turn equals."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    same = ["conv_id", "role", F.md5(F.col("text").cast("binary")).alias("digest")]
    # Only digests are grouped, and only of turns that occur again.
    repeated = (rows.groupBy(*same).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("turn")).alias("first"))
                .where("n > 1").select(F.struct("conv_id", "role", "digest").alias("which"), "first"))
    rows = rows.withColumn("which", F.struct(*same)).join(repeated, "which", "left")
    rows = rows.select(F.col("conv_id").isNotNull().alias("known"), F.coalesce("conv_id", F.lit(0)).alias("conv_id"),
                       F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"),
                       "role", "text", F.coalesce(F.struct("turn") != F.col("first"), F.lit(False)).alias("again"))
    return rows.repartition("known", "conv_id").sortWithinPartitions(
        "known", "conv_id", F.desc("numbered"), F.desc("turn"), F.desc("role"), F.desc("text"))


def repair_report(turns: DataFrame, spill_chars: int = SPILL_CHARS) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) on its faults and repair.

    Turns are taken by number, those without one first, and equal numbers by role and text.
    Null roles and texts count as a space; rows without ``conv_id`` are one
    conversation.  ``gaps`` counts missing numbers between the first and the last.
    Each turn has one fault at most: ``blank``, else ``duplicate`` of an earlier turn, else
    ``truncated`` (no sentence end).  ``illegal`` counts neighbours whose roles do not
    follow each other.  ``audit`` holds the letters of the cheapest edits (Delete,
    Insert, Keep, Rerole), the alphabetically first if several cost the same, and
    ``repaired_sha256`` covers ``role:text`` of what they leave, joined by newlines.

    A conversation is one stream in one task, whatever its length.
    """

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in REPORT_SCHEMA.split(", ")]
        rows, size = [], 0
        for conv_id, gaps, repair in _conversations(batches, spill_chars):
            audit, digest, gap = bytearray(), sha256(), ""
            for edit, role, text in repair.edits():
                audit += edit.encode()
                if edit != "D":
                    digest.update(f"{gap}{role}:{text}".encode())
                    gap = "\n"
            rows.append((conv_id, gaps, *repair.faults.values(), repair.illegal, repair.cost, audit.decode(),
                         digest.hexdigest()))
            size += len(audit) + 100
            if size > 1_000_000:
                yield pd.DataFrame(rows, columns=columns)
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=columns)

    return _sorted_turns(turns).mapInPandas(apply, REPORT_SCHEMA)


def repaired_turns(turns: DataFrame, spill_chars: int = SPILL_CHARS) -> DataFrame:
    """The turns that ``repair_report`` describes: ``position`` from 0, ``edit``, ``role`` and ``text``.

    Conversations of which nothing is left have no rows.
    """

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in TURN_SCHEMA.split(", ")]
        rows, size = [], 0
        for conv_id, _, repair in _conversations(batches, spill_chars):
            kept = (turn for turn in repair.edits() if turn[0] != "D")
            for position, (edit, role, text) in enumerate(kept):
                rows.append((conv_id, position, edit, role, text))
                size += len(text) + 100
                if size > 1_000_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
        yield pd.DataFrame(rows, columns=columns)

    return _sorted_turns(turns).mapInPandas(apply, TURN_SCHEMA)
