"""Repair the structure of conversations with the fewest edits.

A sound conversation is empty, or has user and assistant messages in turn, after a system message or none. The cheapest way there
is found by the Viterbi algorithm over four states: nothing kept yet, or the role of the last message kept. A state's best
edits are a path in a tree of back pointers. As soon as all states share a first part of their paths, that part is final:
its edits are returned and its nodes freed. So memory follows what is still open, not the length of a conversation.

| Edit | Letter | Cost |
| --- | --- | --- |
| keep a message | K | 0 |
| give it the role user or assistant | R | 1 |
| delete it | D | 2 |
| insert an empty message of the user or assistant | I | 5 |

Blank and repeated messages must go. A truncated message that stays costs 5 more. Of equally cheap repairs, the one
whose letters come first in the alphabet is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from credlake.workers import travel_by_value

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
#: Roles that may follow each state; the empty state is that of nothing kept.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
SPACE = r"\x20\x09-\x0D"


class Edit:
    """A node in the tree of back pointers. ``after`` holds the nodes that point back to it."""

    __slots__ = ("letter", "row", "role", "text", "before", "after")

    def __init__(self, letter=None, row=None, role=None, text=None, before=None):
        self.letter, self.row, self.role, self.text, self.before, self.after = letter, row, role, text, before, set()
        if before is not None:
            before.after.add(self)


class Repair:
    """The cheapest edits of one conversation, found row by row.

    ``states`` maps each state to its cost, the rank of its letters among all states, and its last edit. No state's
    letters begin another's: after a row, all have as many letters other than I, insertions come right before the message
    that needs them, and more insertions cost more. So ranks decide ties without reading the paths again.
    """

    def __init__(self):
        self.root = Edit()
        self.states = {"": (0, 0, self.root)}

    def add(self, role: str, text: str, fault: str | None, row: int) -> Iterator[Edit]:
        """Take the next message; returns edits that have become final."""
        options = {}

        def offer(state, cost, rank, letters, before, *made):
            best = options.get(state)
            if best is None or (cost, rank, letters) < best[:3]:
                options[state] = (cost, rank, letters, before, made)

        stays = TRUNCATED if fault == "truncated" else 0
        for state, (cost, rank, last) in self.states.items():
            offer(state, cost + DELETE, rank, "D", last, (None, None))
            if fault in ("blank", "duplicate"):
                continue
            for name in "sua":
                if name != role[:1] and name not in ROLES:
                    continue
                letter, price = ("K", 0) if name == role[:1] else ("R", RELABEL)
                kept = (role if letter == "K" else ROLES[name], text)
                if name in FOLLOWS[state]:
                    offer(name, cost + price + stays, rank, letter, last, kept)
                elif name in ROLES:
                    missing = (ROLES["a" if name == "u" else "u"], "")
                    offer(name, cost + INSERT + price + stays, rank, "I" + letter, last, missing, kept)
        self._drop_hopeless(options)
        self._advance(options, row)
        return self._settle()

    @staticmethod
    def _drop_hopeless(options: dict) -> None:
        """Leave out states that another one beats whatever follows. Otherwise, paths would stay apart for ever."""
        if "a" in options:
            cost = options["a"][0]
            if "s" in options and options["s"][0] > cost:
                del options["s"]
            # Only a system message to come can favour an empty conversation, by the price of deleting it.
            if "" in options and options[""][0] > cost + DELETE:
                del options[""]

    def _advance(self, options: dict, row: int | None) -> None:
        before = [last for _, _, last in self.states.values()]
        order = sorted(options, key=lambda state: options[state][1:3])
        self.states = {}
        for rank, state in enumerate(order):
            cost, _, letters, last, made = options[state]
            for letter, (role, text) in zip(letters, made):
                last = Edit(letter, None if letter == "I" else row, role, text, last)
            self.states[state] = (cost, rank, last)
        for edit in before:
            while edit is not self.root and not edit.after and edit.before is not None:
                edit.before.after.discard(edit)
                edit = edit.before

    def _settle(self) -> Iterator[Edit]:
        ends = {id(last) for _, _, last in self.states.values()}
        while len(self.root.after) == 1 and id(self.root) not in ends:
            self.root = self.root.after.pop()
            self.root.before = None
            yield self.root

    def finish(self) -> tuple[int, list[Edit]]:
        """The whole cost, and the edits that were still open."""
        options = {}
        for state, (cost, rank, last) in self.states.items():
            missing = {"": "", "s": "ua", "u": "a", "a": ""}[state]
            options[state] = (cost + INSERT * len(missing), rank, "I" * len(missing), last, [(ROLES[m], "") for m in missing])
        best = min(options, key=lambda state: options[state][:3])
        cost, _, letters, last, made = options[best]
        for letter, (role, text) in zip(letters, made):
            last = Edit(letter, None, role, text, last)
        path = []
        while last is not self.root:
            path.append(last)
            last = last.before
        return cost, path[::-1]


def with_faults(messages: DataFrame) -> DataFrame:
    """Add the first ``fault`` of each message: blank, duplicate or truncated, else null.

    A message is a duplicate if its role and text occur earlier in the conversation. Earlier is by ``turn``, nulls first.
    The work is dealt by conversation and message, so a long conversation is shared by many tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    seen = F.row_number().over(Window.partitionBy("conv_id", "_said").orderBy("turn"))

    def holds(pattern: str) -> Column:
        return F.coalesce(F.col("text").rlike(pattern), F.lit(False))

    fault = (
        F.when(~holds(f"[^{SPACE}]"), "blank").when(F.col("_seen") > 1, "duplicate")
        .when(~holds(rf"[.!?][{SPACE}]*\z"), "truncated"))
    return messages.withColumn("_said", said).withColumn("_seen", seen).withColumn("fault", fault).drop("_said", "_seen")


EDIT_FIELDS = [
    ("edit", pa.string(), "string"), ("turn", pa.int64(), "long"), ("role_before", pa.string(), "string"),
    ("fault", pa.string(), "string"), ("role", pa.string(), "string"), ("text", pa.string(), "string"),
    ("cost", pa.int64(), "long"),
]


def repair(messages: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order, with the messages they leave.

    ``messages`` has the columns ``conv_id``, ``turn`` (whole numbers), ``role`` and ``text``; others are ignored. Messages are taken
    by turn, nulls first; those of one turn by role and text. A role counts by its first letter. Null roles and texts are empty.

    Returns ``conv_id``, ``edit``, and of the message that it changes ``turn``, ``role_before`` and ``fault`` (null for
    insertions), then ``role`` and ``text`` of the message that it leaves (null for deletions). ``cost`` is that of the
    whole repair, on its last edit only. A conversation's rows follow each other within one partition. Memory holds the
    messages between the last final edit and the current one. An empty table gives no rows.
    """
    found = with_faults(messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "fault")
    repeated = F.col("fault").eqNullSafe("duplicate")
    dealt = found.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", repeated)
    kind = messages.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, current, waiting, row = None, None, {}, 0

        def told(edits, cost=None):
            edits = list(edits)
            for i, edit in enumerate(edits, 1):
                whole = cost if i == len(edits) else None
                yield (key, edit.letter, *waiting.pop(edit.row, (None, None, None)), edit.role, edit.text, whole)

        def ended():
            cost, edits = current.finish()
            # The cost goes with the last edit, so the final one is held back until here.
            yield from told([*held, *edits], cost)

        held = []
        for batch in batches:
            out = []
            for conv_id, turn, role, text, fault in zip(*batch.to_pydict().values()):
                if current is None or conv_id != key:
                    if current is not None:
                        out.extend(ended())
                    key, current, held = conv_id, Repair(), []
                row += 1
                waiting[row] = (turn, role, fault)
                final = [*held, *current.add(role, text, fault, row)]
                held = final[-1:]
                out.extend(told(final[:-1]))
            yield _edits(out, batch.schema.field(0).type)
        if current is not None:
            yield _edits(list(ended()), batch.schema.field(0).type)

    return dealt.mapInArrow(run, f"conv_id {kind}, " + ", ".join(f"{name} {sql}" for name, _, sql in EDIT_FIELDS))


def _edits(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * (len(EDIT_FIELDS) + 1)
    types = [id_type, *(t for _, t, _ in EDIT_FIELDS)]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)], names=["conv_id", *(name for name, _, _ in EDIT_FIELDS)])


class Report:
    """What was wrong with one conversation and how it was repaired."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.first, self.last, self.role = conv_id, 0, None, None, None
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.cost, self.letters, self.text = 0, [], None

    def add(self, edit, turn, role_before, fault, role, text, cost) -> None:
        self.letters.append(edit)
        self.cost = cost if cost is not None else self.cost
        if edit != "I":
            if fault is not None:
                self.counts[fault] += 1
            if self.role is not None and self.role + role_before[:1] not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.role = role_before[:1]
            if turn is not None and turn != self.last:
                self.turns, self.first, self.last = self.turns + 1, turn if self.first is None else self.first, turn
        if edit != "D":
            if self.text is None:
                self.text = hashlib.sha256()
            else:
                self.text.update(b"\n")
            self.text.update(f"{role}:{text}".encode())

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        digest = (self.text or hashlib.sha256()).hexdigest()
        return {
            "conv_id": self.conv_id, "gaps": gaps, **self.counts, "cost": self.cost, "audit": "".join(self.letters),
            "repaired_sha256": digest}


def report(edits: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost, letters and result of its repair.

    ``edits`` are rows as ``repair`` returns them. ``gaps`` counts turn numbers missing between the first and the last.
    ``blank``, ``duplicate`` and ``truncated`` count messages by their first fault, and ``illegal`` neighbours whose roles may not
    follow each other. ``repaired_sha256`` covers ``role:text`` of the messages left, with line feeds between them.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    texts = ("audit", "repaired_sha256")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            schema = pa.schema([
                ("conv_id", batch.schema.field(0).type), *((n, pa.int64()) for n in numbers), *((n, pa.string()) for n in texts)])
            done = []
            for conv_id, *edit in zip(*batch.to_pydict().values()):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = Report(conv_id)
                current.add(*edit)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.row()], schema)

    return edits.mapInArrow(
        read, f"conv_id {kind}, " + ", ".join([*(f"{n} long" for n in numbers), *(f"{n} string" for n in texts)]))


travel_by_value(__name__)
