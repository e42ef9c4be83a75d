"""Formatting conversations as training windows with a loss mask.

A conversation is cut at turn boundaries into windows of a token budget.
Running sums of turn sizes decide where a window ends.  Every window starts
with the conversation's system turn and repeats a limited number of earlier
tokens as context.  Only assistant text that no earlier window had is under
the loss mask, so that each target is learned once.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Control strings
that occur inside a role or text are escaped by a backslash after their
first character, one more than they may already have there, so that the
written text never contains a false control string and reads back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.byte_pairs import TextEncoder, rank_file

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this template and of other common chat templates.
CONTROL = (TURN, TEXT, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>",
           "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_TAILS = "|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROL)
_PLAIN = re.compile(f"(?={_TAILS})(.)", re.DOTALL)
_ESCAPED = re.compile("(?=" + "|".join(re.escape(c[0]) + r"\\+" + re.escape(c[1:]) for c in CONTROL) + r")(.)\\",
                      re.DOTALL)
_WRITTEN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)

WINDOW_SCHEMA = ("conv_id long, window long, formatted string, loss_from array<long>, loss_to array<long>, "
                 "n_repeated long, n_system long")


def escape(text: str) -> str:
    """Mark control strings inside a text as plain text."""
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns written in a window."""
    return [(unescape(role), unescape(text)) for role, text in _WRITTEN.findall(formatted)]


def written(role: str, text: str) -> tuple[str, str]:
    """A turn as the template writes it: what comes before its text, and the text."""
    return TURN + escape(role) + TEXT, escape(text)


@dataclass
class _Windows:
    """Windows of one conversation, built turn by turn; holds the current window only."""

    conv_id: int
    budget: int
    history: int
    system: tuple[str, str, int] | None = None
    number: int = 0
    repeated: int = 0
    turns: list[tuple[str, str, int]] = field(default_factory=list)

    def add(self, role: str, text: str, size: int) -> Iterator[tuple]:
        if self.number == 0 and not self.turns and self.system is None and role == "system":
            self.system = (role, text, size)
            return
        used = sum(t[2] for t in self.turns) + (self.system[2] if self.system else 0)
        if len(self.turns) > self.repeated and used + size > self.budget:
            yield self.close()
            self._repeat(size)
        self.turns.append((role, text, size))

    def _repeat(self, incoming: int) -> None:
        """Keep the latest turns that fit into the history allowance and leave room for the next turn."""
        room = min(self.history, self.budget - incoming - (self.system[2] if self.system else 0))
        kept = []
        for turn in reversed(self.turns):
            room -= turn[2]
            if room < 0:
                break
            kept.insert(0, turn)
        self.turns, self.repeated = kept, len(kept)

    def close(self) -> tuple:
        parts, at, loss_from, loss_to = [], 0, [], []
        turns = ([self.system] if self.system else []) + self.turns
        known = (self.system is not None) + self.repeated
        for i, (role, text, _) in enumerate(turns):
            head, body = written(role, text)
            if role == "assistant" and i >= known:
                loss_from.append(at + len(head))
                loss_to.append(at + len(head) + len(body))
            parts.append(head + body + END)
            at += len(parts[-1])
        system_again = int(self.system is not None and self.number > 0)
        out = (self.conv_id, self.number, "".join(parts), loss_from, loss_to, self.repeated, system_again)
        self.number += 1
        return out


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512, ranks: str | None = None) -> DataFrame:
    """Windows of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``budget`` and ``history`` are numbers of tokens of written turns, markers
    included, by the rank file ``ranks`` (by default the one that TOKENIZER_DIR has).

    Result: ``formatted`` text; the character ranges under the loss mask
    (``loss_from`` inclusive, ``loss_to`` exclusive); how many of its first
    turns repeat history (``n_repeated``) and whether the system turn is a
    repetition (``n_system``).  Null roles and texts count as empty, repeated
    rows as repeated turns; turns with equal numbers are ordered by role and
    text.  Rows without a conversation are one conversation.  A turn larger
    than the budget gets a window that exceeds it, as turns are never cut.

    Rows are sorted within partitions and read as a stream, so a conversation
    of any length needs memory for one window only.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    with open(ranks or rank_file(), "rb") as f:
        table = turns.sparkSession.sparkContext.broadcast(f.read())

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in WINDOW_SCHEMA.split(", ")]
        current, out, encoder = None, [], TextEncoder(table.value)
        for batch in batches:
            ids = [None if pd.isna(i) else int(i) for i in batch.conv_id]
            for conv_id, role, text in zip(ids, batch.role, batch.text):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        out.append(current.close())
                    current = _Windows(conv_id, budget, history)
                out.extend(current.add(role, text, len(encoder.ids("".join(written(role, text)) + END))))
            if out:
                yield pd.DataFrame(out, columns=columns)
                out = []
        if current is not None:
            yield pd.DataFrame([current.close()], columns=columns)

    return rows.mapInPandas(apply, WINDOW_SCHEMA)


READ_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
               "formatted_chars long")


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of every conversation as its windows hold it, leaving out repeated turns.

    ``turns_sha256`` covers role, newline, text and newline of each turn;
    ``loss_sha256`` and ``loss_chars`` the unescaped text under the loss mask;
    ``formatted_chars`` is the length of all windows.
    """
    from hashlib import sha256

    rows = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in READ_SCHEMA.split(", ")]
        state, out = None, []

        def result():
            conv_id, turns, n, loss, chars, length = state
            return conv_id, n, turns.hexdigest(), chars, loss.hexdigest(), length

        for batch in batches:
            ids = [None if pd.isna(i) else int(i) for i in batch.conv_id]
            for conv_id, w in zip(ids, batch.itertuples()):
                if state is None or state[0] != conv_id:
                    if state is not None:
                        out.append(result())
                    state = [conv_id, sha256(), 0, sha256(), 0, 0]
                said = read_turns(w.formatted)
                for role, text in said[w.n_system + w.n_repeated:] if w.n_system or not w.window else \
                        said[w.n_repeated:]:
                    state[1].update(f"{role}\n{text}\n".encode())
                    state[2] += 1
                for start, end in zip(w.loss_from, w.loss_to):
                    target = unescape(w.formatted[start:end])
                    state[3].update(target.encode())
                    state[4] += len(target)
                state[5] += len(w.formatted)
            if out:
                yield pd.DataFrame(out, columns=columns)
                out = []
        if state is not None:
            yield pd.DataFrame([result()], columns=columns)

    return rows.mapInPandas(apply, READ_SCHEMA)
