"""Repairs of conversations against trying every sequence of edits."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from starlens.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, again string, first long"
WHOLE = re.compile(r"(s?(ua)+)?")


def with_faults(rows):
    """A conversation's (turn, role, text) rows in order, and the fault of each."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen
                      else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    return rows, faults


def cheapest(rows, faults):
    """Cheapest, then alphabetically first edits, by Dijkstra's search over (rows read, role initials)."""
    queue, closed = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, i, roles, said = heapq.heappop(queue)
        if i == len(rows) and WHOLE.fullmatch(roles):
            return cost, edits, said
        if (i, roles) in closed:
            continue
        closed.add((i, roles))

        def push(more, edit, initial, line, following):
            if re.fullmatch(r"s?(ua)*u?", roles + initial):
                heapq.heappush(queue, (cost + more, edits + edit, following, roles + initial,
                                       said + ((line,) if edit != "D" else ())))

        for new in ("user", "assistant"):
            push(3, "I", new[0], new + ":", i)
        if i < len(rows):
            _, role, text = rows[i]
            push(4, "D", "", "", i + 1)
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                if role:
                    push(extra, "K", role[:1], f"{role}:{text}", i + 1)
                for new in ("user", "assistant"):
                    push(3 + extra, "R", new[0], f"{new}:{text}", i + 1)


def expected(rows):
    rows, faults = with_faults(rows)
    cost, audit, said = cheapest(rows, faults)
    turns = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, sha256("\n".join(said).encode()).hexdigest())


def made_up_turns(seed, conversations=150):
    """Made-up conversations with every kind of fault, equal numbers and nulls."""
    draw = random.Random(seed)
    rows = []
    for c in [None, *range(-3, conversations)]:
        for turn in range(draw.randint(1, 8)):
            row = (c, draw.choice([turn, turn, turn, turn + 3, None]),
                   draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                   draw.choice(["Yes.", "No!", "So", f"{turn}?", " \n", "", None, "Ünd. \t"]))
            rows += [row] * draw.choice([1, 1, 1, 2])
    return rows


def test_reports_equal_search_over_all_edits(spark):
    rows = made_up_turns(5)
    by_conversation = defaultdict(list)
    for c, *row in rows:
        by_conversation[c].append(tuple(row))
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    for limit in (repair.SPILL_CHARS, 150):     # with and without turns in files
        got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(df, limit).collect()}
        assert got == {c: expected(r) for c, r in by_conversation.items()}


def test_repaired_turns_are_what_the_report_covers(spark):
    df = spark.createDataFrame([(*r, "x", 1) for r in made_up_turns(6)], SCHEMA)
    digests = {r.conv_id: r.repaired_sha256 for r in repair.repair_report(df).collect()}
    lines = defaultdict(list)
    for r in repair.repaired_turns(df).orderBy("conv_id", "position").collect():
        assert r.position == len(lines[r.conv_id]) and r.edit in "IKR"
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert digests == {c: sha256("\n".join(lines[c]).encode()).hexdigest() for c in digests}


def test_a_very_long_conversation_and_none(spark):
    turns = spark.range(60_000).select(
        F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id").cast("string"), F.lit(" says so.")).alias("text"))
    row = repair.repair_report(turns.where("turn <> 30001"), 100_000).first()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 3)
    assert row.audit == "K" * 30_001 + "I" + "K" * 29_998
    assert repair.repair_report(turns.limit(0)).count() == 0
