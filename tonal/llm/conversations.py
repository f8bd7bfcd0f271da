"""Repair of conversations whose turns are missing, repeated, blank, cut off or in the wrong role.

A sound conversation is an optional system turn followed by pairs of a user's and an assistant's turn. The
repair parses a conversation over this grammar like a generalised LR parser: a stack may end in several ways
at once, one for each role that can be on top, and every turn shifts each of them by keeping, deleting or
relabelling the turn, or by putting an empty turn in front of it. Stacks with the same top merge into the
cheapest, and of equally cheap ones the one whose edits come first in the alphabet.

Edits that all stacks share are final and are passed on at once, so a task holds only turns that are still open.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

#: Roles by their initials, and what may follow each; the empty one stands for the start.
ROLES = {"u": "user", "a": "assistant"}
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Initials of neighbouring turns in a sound conversation.
PAIRS = {top + initial for top, initials in FOLLOWERS.items() if top for initial in initials}
#: Tops of stacks that end a sound conversation.
ENDS = ("", "a")
DELETE, INSERT, KEEP, RELABEL = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, RELABEL: 3}
#: What a kept turn costs more when its text is cut off.
TRUNCATED_COST = 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

WHITE = " \t\n\v\f\r"
#: Turns that leave a task together.
BATCH_ROWS, BATCH_CHARS = 2_000, 4 << 20
TURNS = pa.schema(
    [
        ("turn", pa.int64()), ("fault", pa.string()), ("follows", pa.bool_()),
        ("edit", pa.string()), ("cost", pa.int64()), ("role", pa.string()), ("text", pa.string()),
    ]
)


def fault_of(text: str, repeated: bool) -> str | None:
    """The first fault of a turn, if any: blank, a duplicate of an earlier one, or without a closing mark."""
    end = text.rstrip(WHITE)[-1:]
    return BLANK if not end else DUPLICATE if repeated else None if end in ".!?" else TRUNCATED


class Parser:
    """The stacks of one conversation: for each top the cost, the open edits and the initials they give.

    Both are strings with a character for each edit; a deleted turn gives the initial ``-``.
    """

    def __init__(self):
        self.stacks = {"": (0, "", "")}
        self.open: deque[tuple] = deque()

    def _inserted(self) -> dict[str, tuple[int, str, str]]:
        """The stacks with those that inserted turns lead to."""
        stacks = dict(self.stacks)
        waiting = list(stacks)
        while waiting:
            top = waiting.pop()
            cost, edits, initials = stacks[top]
            for initial in set(FOLLOWERS[top]) & set(ROLES):
                found = cost + COSTS[INSERT], edits + INSERT, initials + initial
                if initial not in stacks or found < stacks[initial]:
                    stacks[initial] = found
                    waiting.append(initial)
        return stacks

    def shift(self, turn: tuple, initial: str, fault: str | None) -> Iterator[tuple]:
        """Take a turn in; yield the edits that are final, as ``(edit, initial, turn)``."""
        self.open.append(turn)
        stacks: dict[str, tuple[int, str, str]] = {}
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        for top, (cost, edits, initials) in self._inserted().items():
            found = [(top, cost + COSTS[DELETE], DELETE, "-")]
            if fault in (None, TRUNCATED):
                for follower in FOLLOWERS[top]:
                    if follower == initial:
                        found.append((follower, cost + COSTS[KEEP] + more, KEEP, follower))
                    elif follower in ROLES:
                        found.append((follower, cost + COSTS[RELABEL] + more, RELABEL, follower))
            for new_top, new_cost, edit, gives in found:
                stack = new_cost, edits + edit, initials + gives
                if new_top not in stacks or stack < stacks[new_top]:
                    stacks[new_top] = stack
        self.stacks = stacks
        yield from self._settle(len(commonprefix([edits for _, edits, _ in stacks.values()])))

    def end(self) -> Iterator[tuple]:
        """Yield the remaining edits of the cheapest stack that ends the conversation soundly."""
        self.stacks = {"": min(stack for top, stack in self._inserted().items() if top in ENDS)}
        yield from self._settle(len(self.stacks[""][1]))

    def _settle(self, count: int) -> Iterator[tuple]:
        stacks = self.stacks.values()
        count = min(count, len(commonprefix([initials for _, _, initials in stacks])))
        if count:
            _, edits, initials = next(iter(stacks))
            for edit, initial in zip(edits[:count], initials[:count]):
                yield edit, initial, None if edit == INSERT else self.open.popleft()
            self.stacks = {top: (cost, edits[count:], initials[count:]) for top, (cost, edits, initials) in self.stacks.items()}


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edited turns ``(conv_id, *TURNS)`` of turns ``(conv_id, turn, role, text, repeated)`` in order."""
    conv_id, parser, before = None, None, None

    def edited(edits: Iterator[tuple]) -> Iterator[tuple]:
        for edit, initial, held in edits:
            turn, fault, follows, role, text = held or (None, None, None, None, "")
            cost = COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
            yield conv_id, turn, fault, follows, edit, cost, ROLES[initial] if edit in (INSERT, RELABEL) else role, text

    for found, turn, role, text, repeated in rows:
        if parser is None or found != conv_id:
            if parser:
                yield from edited(parser.end())
            conv_id, parser, before = found, Parser(), None
        initial = role[:1]
        follows = None if before is None else before + initial in PAIRS
        before, fault = initial, fault_of(text, repeated)
        yield from edited(parser.shift((turn, fault, follows, role, text), initial, fault))
    if parser:
        yield from edited(parser.end())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, BATCH_ROWS).columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size; ``text`` is the place of the column that may be long."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text])
        if len(held) == BATCH_ROWS or chars > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema.names)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema.names)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation in ``turns (conv_id, turn, role, text)``, one row per edited turn.

    Turns count in the order of ``turn``, nulls first, then role and text. A null role or text counts as one
    space. Result: ``conv_id, turn, fault, follows, edit, cost, role, text``; ``edit`` is K (kept), R (given
    another role), D (deleted, only listed) or I (an empty turn put in, with a null ``turn``), ``fault`` the first
    fault of the turn as it came, and ``follows`` whether its role could follow the one before it (null for the
    first). Blank turns and duplicates of earlier turns are always deleted.

    The rows of a conversation stay together and in order within their partition, for ``describe_repairs``.
    A conversation passes one task as a stream, however long it is. Other columns are ignored.
    """
    space = F.lit(" ")
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), space).alias("role"), F.coalesce(F.col("text").cast("string"), space).alias("text"),
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ordered = rows.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")
    kind = rows.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([pa.field("conv_id", first.schema.types[0]), *TURNS])
            yield from _batches(_repaired(_rows(chain([first], batches))), schema, len(schema) - 1)

    types = "turn long, fault string, follows boolean, edit string, cost long, role string, text string"
    return ordered.mapInArrow(repair, f"conv_id {kind}, {types}")


class Description:
    """Figures of one conversation, taken in turn by turn."""

    def __init__(self):
        self.first = self.last = None
        self.distinct = self.illegal = self.cost = 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.audit: list[str] = []
        self.hash, self.joint = hashlib.sha256(), b""

    def add(self, turn: int | None, fault: str | None, follows: bool | None, edit: str, cost: int, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        if fault:
            self.faults[fault] += 1
        self.illegal += follows is False
        self.cost += cost
        self.audit.append(edit)
        if edit != DELETE:
            self.hash.update(self.joint + f"{role}:{text}".encode())
            self.joint = b"\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()


def _described(rows: Iterator[tuple]) -> Iterator[tuple]:
    conv_id, found = None, None
    for row in rows:
        if found is None or row[0] != conv_id:
            if found:
                yield conv_id, *found.row()
            conv_id, found = row[0], Description()
        found.add(*row[1:])
    if found:
        yield conv_id, *found.row()


def describe_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_turns``, whose rows must still be in their order.

    ``gaps`` counts the missing numbers between the least and the greatest ``turn``; ``blank``, ``duplicate`` and
    ``truncated`` the turns by fault; ``illegal`` the turns whose role could not follow the one before. ``cost`` and
    ``audit`` are the cost and the letters of the edits, and ``repaired_sha256`` is the checksum of the repaired
    conversation, written as ``role:text`` lines.
    """
    counts = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            fields = [(name, pa.int64()) for name in counts] + [("audit", pa.string()), ("repaired_sha256", pa.string())]
            schema = pa.schema([pa.field("conv_id", first.schema.types[0]), *map(pa.field, *zip(*fields))])
            yield from _batches(_described(_rows(chain([first], batches))), schema, len(schema) - 2)

    types = ", ".join(f"{name} long" for name in counts)
    return repaired.mapInArrow(describe, f"conv_id {kind}, {types}, audit string, repaired_sha256 string")
