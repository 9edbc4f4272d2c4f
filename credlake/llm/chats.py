"""Rebuild conversations from their event logs and format them for training.

A chat service logs what happens, not what remains: replies arrive in pieces, users rewrite a message, a
reply is generated anew or taken back. The log is dealt by conversation and sorted by message and sequence number. One pass
then folds each message's events into its final text and renders it. A task holds one message at a time, however long
the conversation is.

Each message becomes a piece of text between marks:

    <|im_start|>user
    Hello<|im_end|>

A text that spells a control string of this or another common chat template gets a backslash inside that string, so no tokenizer
takes it for a mark. ``read_pieces`` takes these backslashes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credlake.workers import travel_by_value

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: What follows the first character of a control string.
_CONTROL = r"(?=(?:\|\w+\|>|/?s>|/?SYS>>|/?INST\]))"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_PIECE = re.compile(re.escape(START) + r"(.*)\n((?s:.*))" + re.escape(END) + r"\n")


def escape(text: str) -> str:
    """Put a backslash after the first character of each control string, also of those that have some already."""
    return _PLAIN.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render(role: str, text: str) -> tuple[str, int | None, int | None]:
    """A message between its marks, and where the text to learn from starts and ends, if there is any."""
    name, body = escape(role.replace("\\", "\\\\").replace("\n", "\\n")), escape(text)
    piece = f"{START}{name}\n{body}{END}\n"
    if role != LEARNED_ROLE:
        return piece, None, None
    start = len(START) + len(name) + 1
    return piece, start, start + len(body)


def parse(piece: str) -> tuple[str, str]:
    """The role and the text that a piece was rendered from."""
    name, body = _PIECE.fullmatch(piece).groups()
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
    return role, unescape(body)


class Message:
    """A message while its events are folded."""

    def __init__(self):
        self.role, self.parts, self.removed, self.last = "", [], False, None

    def apply(self, seq, event: str | None, role: str | None, text: str | None) -> None:
        if seq is not None and seq == self.last:
            return  # delivered twice
        self.last = seq
        if role is not None:
            self.role = role
        if event in ("edit", "regenerate"):
            self.parts, self.removed = [], False
        elif event == "remove":
            self.removed = True
        if event in ("delta", "edit", "regenerate") and text:
            self.parts.append(text)


def format_chats(log: DataFrame) -> DataFrame:
    """The messages that remain of a log, as pieces of training text in conversation order.

    ``log`` has the columns ``conv_id``, ``message``, ``seq``, ``event``, ``role`` and ``text``; others are ignored.
    ``message`` tells the messages of a conversation apart and orders them, and ``seq`` orders the events of a message. Both may be
    of any type that sorts; nulls come first, and null is a value. The events are

    - ``delta``: ``text`` follows what the message holds already,
    - ``edit``: ``text`` replaces it, and later deltas follow,
    - ``regenerate``: as an edit, mostly without a text,
    - ``remove``: the message goes, unless an edit or a new reply brings it back.

    Other events change no text. A null text adds nothing, and a message has the last role that is not null, or an empty one. Events
    with equal ``seq`` are one event that was delivered repeatedly; if they differ, the least by event, role and text counts.

    Returns ``conv_id``, ``piece``, ``learn_from`` and ``learn_to``. The pieces of a conversation, joined in order, are
    its training text. The loss counts from code point ``learn_from`` of a piece up to ``learn_to``; both are null for
    messages that are not the assistant's. A conversation's rows follow each other within one partition.
    """
    columns = ["conv_id", "message", "seq", "event", "role", "text"]
    dealt = log.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)
    kind = log.schema["conv_id"].dataType.simpleString()

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, message = None, None
        for batch in batches:
            out = []
            for conv_id, name, *event in zip(*batch.to_pydict().values()):
                if message is None or (conv_id, name) != key:
                    if message and not message.removed:
                        out.append((key[0], *render(message.role, "".join(message.parts))))
                    key, message = (conv_id, name), Message()
                message.apply(*event)
            yield _batch(out, batch.schema.field(0).type)
        if message and not message.removed:
            yield _batch([(key[0], *render(message.role, "".join(message.parts)))], batch.schema.field(0).type)

    return dealt.mapInArrow(fold, f"conv_id {kind}, piece string, learn_from int, learn_to int")


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = (id_type, pa.string(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)], names=["conv_id", "piece", "learn_from", "learn_to"])


class Reading:
    """Sizes and digests of one conversation, read from its pieces."""

    def __init__(self, conv_id):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, piece: str, learn_from: int | None, learn_to: int | None) -> None:
        role, text = parse(piece)
        self.n_turns += 1
        self.formatted_chars += len(piece)
        self.turns.update(f"{role}\n{text}\n".encode())
        if learn_from is not None:
            learned = unescape(piece[learn_from:learn_to])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
            "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.formatted_chars,
        }


def read_pieces(pieces: DataFrame) -> DataFrame:
    """One row per conversation: what its formatted text says when it is read back.

    ``pieces`` are rows as ``format_chats`` returns them. ``turns_sha256`` covers role and text of each message, each with a line
    feed after it. ``loss_sha256`` covers the text that the loss counts, without its escapes, and ``loss_chars`` counts
    its code points. A digest runs over a conversation in order, so one task reads it, a piece at a time.
    """
    kind = pieces.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reading = None
        for batch in batches:
            done = []
            for conv_id, *piece in zip(*batch.to_pydict().values()):
                if reading is None or conv_id != reading.conv_id:
                    if reading:
                        done.append(reading.row())
                    reading = Reading(conv_id)
                reading.add(*piece)
            if done:
                yield pa.RecordBatch.from_pylist(done, _reading_schema(batch.schema.field(0).type))
        if reading:
            yield pa.RecordBatch.from_pylist([reading.row()], _reading_schema(batch.schema.field(0).type))

    return pieces.select("conv_id", "piece", "learn_from", "learn_to").mapInArrow(
        read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _reading_schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([
        ("conv_id", id_type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


travel_by_value(__name__)
