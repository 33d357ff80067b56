"""Format conversations as training windows within a token budget.

``format_conversations`` packs whole turns into windows: the running sum of
turn tokens decides where a window ends. Every window repeats the leading
system turn and, within ``history_tokens``, the last turns of the window
before it, so that an answer keeps some context. The loss mask of a window
covers the texts of assistant turns that it shows for the first time;
repeated ones are context only.

Turns are marked by control strings. A text that holds such a string gets a
backslash after its first character, which ``read_windows`` takes out again,
so no text can open or close a turn and every text comes back unchanged.

Turns are ordered by ``turn``, ties by role and text; NULL texts and roles
count as empty, a NULL turn comes first, and repeated rows are turns of their
own. A turn longer than the budget gets a window of its own and is kept whole.
Both functions stream over rows sorted by conversation, so a task holds one
window at a time however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.arrow import in_batches, rows_of

#: What opens and closes a turn, by role; any other role is written out.
MARKS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
OTHER_OPEN, OTHER_TEXT, OTHER_CLOSE = "[ROLE]", "[TEXT]", "[/ROLE]"
CONTROLS = sorted({m for pair in MARKS.values() for m in pair} | {OTHER_OPEN, OTHER_TEXT, OTHER_CLOSE})

_RESTS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_ESCAPE = re.compile(rf"([<\[])(?=\\*(?:{_RESTS}))")
_UNESCAPE = re.compile(rf"([<\[])\\(?=\\*(?:{_RESTS}))")
_TURN = re.compile(
    "|".join(f"{re.escape(a)}(?P<{role}>.*?){re.escape(b)}" for role, (a, b) in MARKS.items())
    + rf"|{re.escape(OTHER_OPEN)}(?P<role>.*?){re.escape(OTHER_TEXT)}(?P<other>.*?){re.escape(OTHER_CLOSE)}",
    re.DOTALL,
)

WINDOW_SCHEMA = "conv_id long, window int, text string, repeated int, loss_start array<int>, loss_end array<int>"
_WINDOW_ARROW = pa.schema(
    [("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("repeated", pa.int32()),
     ("loss_start", pa.list_(pa.int32())), ("loss_end", pa.list_(pa.int32()))]
)
READ_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
               "formatted_chars long")
_READ_ARROW = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """A marked turn and where its text starts and ends in it."""
    if role in MARKS:
        opening, closing = MARKS[role]
    else:
        opening, closing = OTHER_OPEN + escape(role) + OTHER_TEXT, OTHER_CLOSE
    body = escape(text)
    return opening + body + closing, len(opening), len(opening) + len(body)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The (role, text) pairs that a window's text marks."""
    for m in _TURN.finditer(text):
        if m.lastgroup == "other":
            yield unescape(m["role"]), unescape(m["other"])
        else:
            yield m.lastgroup, unescape(m[m.lastgroup])


def _recent(turns: list[tuple], budget: int) -> list[tuple]:
    """The last turns that fit in ``budget`` tokens together."""
    kept = len(turns)
    while kept and turns[kept - 1][2] <= budget:
        budget -= turns[kept - 1][2]
        kept -= 1
    return turns[kept:]


def _windows(turns: Iterable[tuple], budget: int, history: int) -> Iterator[tuple]:
    """(conv_id, window, text, repeated, loss_start, loss_end) from one conversation's sorted turns."""
    system: list[tuple] = []
    context: list[tuple] = []
    new: list[tuple] = []
    conv_id, number, used = None, 0, 0

    def window() -> tuple:
        parts, starts, ends, at = [], [], [], 0
        for i, (role, text, _) in enumerate(context + new):
            part, start, end = write_turn(role, text)
            if i >= len(context) and role == "assistant":
                starts.append(at + start)
                ends.append(at + end)
            parts.append(part)
            at += len(part)
        return conv_id, number, "".join(parts), len(context), starts, ends

    for i, (conv_id, role, text, tokens) in enumerate(turns):
        if new and used + tokens > budget:
            yield window()
            number += 1
            room = budget - tokens - sum(t[2] for t in system)
            seen = new if context or not system else new[len(system):]
            context = system + _recent(seen, min(history, room))
            used, new = sum(t[2] for t in context), []
        if i == 0 and role == "system":
            system = [(role, text, tokens)]
        new.append((role, text, tokens))
        used += tokens
    if new:
        yield window()


def format_conversations(turns: DataFrame, budget_tokens: int = 1024, history_tokens: int = 128) -> DataFrame:
    """Windows of at most ``budget_tokens`` words and marks, apart from longer single turns.

    ``turns`` has ``conv_id, turn, role, text``. The result has one row per
    window: its number in the conversation, its text, how many turns at its
    start are repeated, and the character ranges that count for the loss.
    """
    def run(batches):
        by_conversation = groupby(rows_of(batches), key=lambda r: r[0])
        windows = (w for _, rows in by_conversation for w in _windows(rows, budget_tokens, history_tokens))
        yield from in_batches(windows, _WINDOW_ARROW)

    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    return (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text",
                F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")).alias("tokens"))
        .mapInArrow(run, WINDOW_SCHEMA)
    )


def _read(windows: Iterable[tuple]) -> tuple:
    turns, loss = hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = formatted = 0
    for conv_id, _, text, repeated, starts, ends in windows:
        formatted += len(text)
        for i, (role, said) in enumerate(read_turns(text)):
            if i >= repeated:
                n_turns += 1
                turns.update(f"{role}\n{said}\n".encode())
        for start, end in zip(starts, ends):
            target = unescape(text[start:end])
            loss_chars += len(target)
            loss.update(target.encode())
    return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: one row per conversation with counts and digests.

    ``turns_sha256`` covers role, line break, text, line break of every turn
    in order; ``loss_sha256`` the joined texts under the loss mask.
    """
    def run(batches):
        by_conversation = groupby(rows_of(batches), key=lambda r: r[0])
        yield from in_batches((_read(rows) for _, rows in by_conversation), _READ_ARROW)

    return (
        windows.select("conv_id", "window", "text", "repeated", "loss_start", "loss_end")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "window")
        .mapInArrow(run, READ_SCHEMA)
    )
