"""Conversations as training text, with the parts to learn from marked.

A template says what stands before and after each role's turns, which role may
follow which, and whose text the model learns. A finite-state machine walks over
the turns of a conversation: it checks their order and emits the formatted text
in segments, each with a flag for the loss.

Control strings of the template that occur inside a text are escaped, so no text
can end its own turn. ``read_back`` undoes this and shows what a reader of the
output sees.

Both walk over sorted rows one at a time. A conversation of any length therefore
needs no more memory than its longest turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "conv_id bigint, part bigint, text string, loss boolean, in_order boolean"
#: Segments in one Arrow batch, and characters after which a batch ends early.
BATCH_ROWS, BATCH_CHARS = 4096, 4_000_000


@dataclass(frozen=True)
class ChatTemplate:
    """What stands around the turns of each role, and their order.

    Marks begin with ``[`` or ``<`` and hold neither of them later on. Roles
    without marks of their own are written with ``other``: before the role,
    between role and text, and after the text.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"),
    })
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    #: From each state, the roles that may speak and the state that follows.
    moves: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "told", "user": "asked"},
        "told": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })
    learned: frozenset[str] = frozenset({"assistant"})

    def controls(self) -> list[str]:
        return [*self.other, *(m for pair in self.marks.values() for m in pair)]


class _Escapes:
    """Puts a backslash after the first character of a control string; one that has some already gets one more."""

    def __init__(self, template: ChatTemplate):
        tails = "|".join(sorted({re.escape(c[1:]) for c in template.controls()}, key=len, reverse=True))
        self._plain = re.compile(rf"([\[<])(\\*)(?={tails})")
        self._escaped = re.compile(rf"([\[<])\\(\\*)(?={tails})")

    def escape(self, text: str) -> str:
        return self._plain.sub(r"\1\\\2", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1\2", text)


def turn_segments(turns: Iterator[tuple], template: ChatTemplate) -> Iterator[tuple]:
    """``(conv_id, part, text, loss, in_order)`` for sorted ``(conv_id, role, text)``."""
    escapes = _Escapes(template)
    now, state, part = object(), "", 0
    for conv_id, role, text in turns:
        if conv_id != now:
            now, state, part = conv_id, "start", 0
        following = template.moves.get(state, {}).get(role)
        in_order = following is not None
        # After a turn out of order the walk goes on as if the role had been allowed.
        state = following or next((m[role] for m in template.moves.values() if role in m), state)
        if role in template.marks:
            before, after = template.marks[role]
        else:
            before, after = template.other[0] + escapes.escape(role or "") + template.other[1], template.other[2]
        for piece, loss in ((before, False), (escapes.escape(text or ""), role in template.learned), (after, False)):
            yield conv_id, part, piece, loss, in_order
            part += 1


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], names_types: list[tuple[str, pa.DataType]], text_at: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(names_types)

    def batch(some: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)

    some, chars = [], 0
    for row in rows:
        some.append(row)
        chars += len(row[text_at])
        if len(some) == BATCH_ROWS or chars > BATCH_CHARS:
            yield batch(some)
            some, chars = [], 0
    if some:
        yield batch(some)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """The training text of every conversation of ``turns(conv_id, turn, role, text)``, in segments.

    Columns: ``conv_id``, ``part`` (its place in the conversation, from 0),
    ``text``, ``loss`` (learn this text) and ``in_order`` (the template lets this
    role speak here). The segments of a conversation, put together, are its text.
    They lie in order in one partition.

    Turns go by ``turn``, null first, and ties by role and text. Repeated rows are
    turns of their own, null texts and roles are empty ones, and rows without a
    ``conv_id`` are one conversation. Turns out of order are kept and marked.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(*order).repartition("conv_id").sortWithinPartitions(*order).drop("turn")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("loss", pa.bool_()), ("in_order", pa.bool_())]
        return _batches(turn_segments(_rows(batches), template), kinds, text_at=2)

    return rows.mapInArrow(segments, SEGMENTS)


class _Reader:
    """Reads one conversation's segments and keeps digests of what it finds."""

    def __init__(self, template: ChatTemplate):
        self.template, self.escapes = template, _Escapes(template)
        self.opening = {before: role for role, (before, _) in template.marks.items()}
        self.closing = {after for _, after in template.marks.values()} | {template.other[2]}
        self.marks = re.compile("(" + "|".join(map(re.escape, template.controls())) + ")")

    def start(self) -> None:
        self.turns, self.loss_chars, self.chars, self.in_order = 0, 0, 0, True
        self.all, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, loss: bool, in_order: bool) -> None:
        self.chars += len(text)
        self.in_order &= in_order
        for piece in self.marks.split(text):
            if piece in self.opening:
                self.turns += 1
                self.all.update(f"{self.opening[piece]}\n".encode())
            elif piece == self.template.other[0]:
                self.turns += 1
            elif piece == self.template.other[1] or piece in self.closing:
                self.all.update(b"\n")
            elif piece:
                plain = self.escapes.unescape(piece)
                self.all.update(plain.encode())
                if loss:
                    self.loss_chars += len(plain)
                    self.learned.update(plain.encode())

    def found(self, conv_id: int | None) -> tuple:
        return (conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars, self.in_order)


def read_back(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What the formatted text of each conversation says, one row each.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_chars`` and ``loss_sha256`` the text under the loss flag, all of it
    unescaped. ``formatted_chars`` counts the formatted text, and ``in_order``
    tells whether all turns were.

    Takes the segments as ``format_conversations`` returns them: sorted, and a
    conversation's all in one partition.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            reader, now = _Reader(template), None
            for conv_id, part, text, loss, in_order in _rows(batches):
                if part == 0:
                    if now:
                        yield reader.found(*now)
                    now = (conv_id,)
                    reader.start()
                reader.add(text, loss, in_order)
            if now:
                yield reader.found(*now)

        kinds = [
            ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_()),
        ]
        return _batches(conversations(), kinds, text_at=2)

    return segments.select("conv_id", "part", F.col("text"), "loss", "in_order").mapInArrow(
        read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint, in_order boolean",
    )
