"""Formats conversations as training text with a loss flag for every segment.

A template says for each turn which segments to write and which of them are learned.  A
finite-state machine over the roles checks the order of turns: an optional system turn, then
user and assistant in alternation.  Turns out of order are written like any other and flagged.

Control strings inside a role or text are escaped, so that they mark turns only where the
template put them, and ``read_turns`` restores every text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Segment(NamedTuple):
    """Text to write for a turn; ``learned_from`` names the roles whose segment is trained on."""

    text: str
    learned_from: tuple[str, ...] = ()


class Template(NamedTuple):
    """Segments of one turn, its control strings, and the allowed moves between roles."""

    segments: tuple[Segment, ...]
    turn: str
    body: str
    end: str
    moves: dict[str, tuple[str, ...]]


#: A turn reads ``<|turn|>user<|text|>Hello<|end|>`` and a line feed.
PLAIN = Template(
    segments=(Segment("<|turn|>{role}<|text|>"), Segment("{text}", ("assistant",)),
              Segment("<|end|>\n")),
    turn="<|turn|>", body="<|text|>", end="<|end|>",
    moves={"": ("system", "user"), "system": ("user",), "user": ("assistant",),
           "assistant": ("user",)})


def _controls(template: Template) -> re.Pattern:
    marks = (template.turn, template.body, template.end)
    return re.compile("|".join(re.escape(m) for m in marks))


def escape(text: str, template: Template = PLAIN) -> str:
    """Doubles backslashes, then puts one behind the first letter of each control string."""
    return _controls(template).sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _segment_rows(template: Template):
    def rows(batches):
        conversation, before, turn = None, "", 0
        for batch in batches:
            out = []
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if conv != conversation or turn == 0:
                    conversation, before, turn = conv, "", 0
                role = role or ""
                in_order = role in template.moves.get(before, ())
                values = {"role": escape(role, template), "text": escape(text or "", template)}
                for k, segment in enumerate(template.segments):
                    written = re.sub(r"\{(role|text)\}", lambda m: values[m[1]], segment.text)
                    out.append((conv, turn, k, written, role in segment.learned_from, in_order))
                before, turn = role, turn + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), SEGMENT_TYPES)] if out else
                [pa.array([], t) for t in SEGMENT_TYPES],
                ["conv_id", "position", "segment", "text", "learned", "in_order"])
    return rows


SEGMENT_TYPES = (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.bool_(), pa.bool_())


def format_conversations(turns: DataFrame, template: Template = PLAIN) -> DataFrame:
    """Every conversation's text, one row per segment, in order within each partition.

    ``turns`` has conv_id, turn, role and text.  Returns conv_id, ``position`` (the turn's
    place from 0), ``segment``, ``text``, ``learned`` (whether the loss counts it) and
    ``in_order`` (whether the role may follow the one before).  Turns are ordered by ``turn``;
    ties by role and text, unnumbered turns last.  A null role or text counts as empty.
    A conversation passes through one task row by row, whatever its length.
    """
    return (turns.select(F.col("conv_id").cast("long"), "role", "text", "turn")
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
            .select("conv_id", "role", "text")
            .mapInArrow(_segment_rows(template),
                        "conv_id long, position int, segment int, text string, learned boolean, "
                        "in_order boolean"))


def read_turns(texts: Iterable[str], template: Template = PLAIN) -> Iterator[tuple[str, str]]:
    """Roles and texts of one conversation, from its formatted text in pieces of any length."""
    turn = re.compile("(.*?)".join(re.escape(m) for m in (template.turn, template.body,
                                                         template.end)), re.DOTALL)
    waiting = ""
    for text in texts:
        waiting += text
        if template.end not in text and len(text) >= len(template.end):
            continue
        done = 0
        for found in turn.finditer(waiting):
            yield unescape(found[1]), unescape(found[2])
            done = found.end()
        waiting = waiting[done:]


class _Digest:
    """Running digests of one conversation, read back from its segments."""

    def __init__(self, conv: int, template: Template):
        self.conv, self.template = conv, template
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.in_order = True
        self.waiting: list[str] = []

    def add(self, text: str, learned: bool, in_order: bool) -> None:
        self.chars += len(text)
        self.in_order &= in_order
        if learned:
            plain = unescape(text)
            self.loss_chars += len(plain)
            self.loss.update(plain.encode())
        self.waiting.append(text)
        if self.template.end in text:
            for role, body in read_turns(["".join(self.waiting)], self.template):
                self.n_turns += 1
                self.turns.update(f"{role}\n{body}\n".encode())
            self.waiting = []

    def row(self) -> tuple:
        return (self.conv, self.n_turns, self.turns.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.chars, self.in_order)


def _digest_rows(template: Template):
    types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars",
             "in_order"]

    def batch_of(out):
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names)

    def rows(batches):
        now = None
        for batch in batches:
            out = []
            for conv, text, learned, in_order in zip(*(batch.column(i).to_pylist()
                                                       for i in range(4))):
                if now is None or now.conv != conv:
                    if now is not None:
                        out.append(now.row())
                    now = _Digest(conv, template)
                now.add(text, learned, in_order)
            yield batch_of(out)
        if now is not None:
            yield batch_of([now.row()])
    return rows


def conversation_digests(turns: DataFrame, template: Template = PLAIN) -> DataFrame:
    """One row per conversation that proves its formatted text: what reading it back gives.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; ``loss_sha256`` and
    ``loss_chars`` the unescaped text that the loss counts; ``formatted_chars`` everything
    written; ``in_order`` tells whether all turns came in an allowed order.
    """
    return (format_conversations(turns, template).select("conv_id", "text", "learned", "in_order")
            .mapInArrow(_digest_rows(template),
                        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                        "loss_sha256 string, formatted_chars long, in_order boolean"))
