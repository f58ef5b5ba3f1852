"""Repairing the turn structure of conversations at the least cost.

A sound conversation may open with a system turn and then alternates between user and assistant,
ending with the assistant; no turn is blank or repeats an earlier one. Turns can be kept, deleted,
given the other role or inserted without text. A depth-first branch-and-bound search finds the
cheapest edits, and among these the ones whose initials come first in ASCII order.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: Added to the cost of each truncated turn that stays.
TRUNCATED_COST = 1

# What the turns so far end with. After a user turn comes an assistant turn, else a user turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)
_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
_ENDINGS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_NEVER = 1 << 30

_LAST = re.compile(r"[^\x20\x09-\x0d](?=[\x20\x09-\x0d]*\Z)")
#: Bytes of text that a task holds in memory for one conversation; longer ones wait on its disk.
HELD_BYTES = 16_000_000
_ROWS = 2_000

EDITS = "turn bigint, edit string, fault string, old_role string, role string, text string"


def _moves(ending: int, initial: str, fault: str | None) -> Iterator[tuple[str, int, int, int]]:
    """Edits at a turn in ASCII order: initial, cost, turns used up, what the turns then end with."""
    stays = TRUNCATED_COST if fault == "truncated" else 0
    after = _NEXT[ending]
    if initial is not None:
        yield DELETE, COST[DELETE], 1, ending
    yield INSERT, COST[INSERT], 0, after
    if initial is not None and fault in (None, "truncated"):
        kept = _ENDINGS.get(initial)
        if kept == after or kept == SYSTEM and ending == NOTHING:
            yield KEEP, COST[KEEP] + stays, 1, kept
        yield REROLE, COST[REROLE] + stays, 1, after


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of turns given by the initial of their role and
    their fault (blank, duplicate, truncated or None)."""
    # Suffix bounds: the least that the turns from k on cost after each ending. An insertion leads
    # to another ending at the same turn, so each turn is gone through until nothing gets cheaper.
    bounds = array("i", [_NEVER]) * (4 * (len(turns) + 1))
    bounds[4 * len(turns) + NOTHING] = bounds[4 * len(turns) + ASSISTANT] = 0
    for k in range(len(turns), -1, -1):
        initial, fault = turns[k] if k < len(turns) else (None, None)
        better = True
        while better:
            better = False
            for ending in range(4):
                least = min(cost + bounds[4 * (k + used) + after] for _, cost, used, after in _moves(ending, initial, fault))
                if least < bounds[4 * k + ending]:
                    bounds[4 * k + ending], better = least, True

    # The stack holds prefixes, the one whose initials come first on top. Its edits are kept in
    # `audit` up to its depth. A node reached before was reached by a prefix as cheap or cheaper
    # with initials that come first, so it rules out all later ones.
    best, found = _NEVER, ""
    seen, audit = bytearray(4 * (len(turns) + 1)), bytearray()
    stack = [(0, NOTHING, 0, 0, "")]
    while stack:
        k, ending, cost, depth, edit = stack.pop()
        node = 4 * k + ending
        if seen[node] or cost + bounds[node] > min(best, bounds[NOTHING]):
            continue
        seen[node] = 1
        audit[max(depth - 1, 0) :] = edit.encode()
        if k == len(turns) and ending in (NOTHING, ASSISTANT):
            if cost < best:
                best, found = cost, audit.decode()
            continue
        initial, fault = turns[k] if k < len(turns) else (None, None)
        moves = [(k + used, after, cost + more, depth + 1, name) for name, more, used, after in _moves(ending, initial, fault)]
        stack.extend(reversed(moves))
    return best, found


class _Conversation:
    """The turns of one conversation; long texts wait in a temporary file of the task."""

    def __init__(self, conv_id: object):
        self.conv_id, self.turns, self.faults = conv_id, [], []
        self.lengths, self.texts = array("q"), tempfile.SpooledTemporaryFile(HELD_BYTES)

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        last = _LAST.search(text)
        fault = "blank" if not last else "duplicate" if repeated else None if last[0] in ".!?" else "truncated"
        data = text.encode()
        self.turns.append((turn, role))
        self.faults.append((role[:1], fault))
        self.lengths.append(len(data))
        self.texts.write(data)

    def edits(self) -> Iterator[tuple]:
        if not self.turns:
            yield self.conv_id, None, None, None, None, None, None
        ending, k = NOTHING, 0
        self.texts.seek(0)
        for edit in cheapest_edits(self.faults)[1]:
            if edit == INSERT:
                ending = _NEXT[ending]
                yield self.conv_id, None, edit, None, None, _NAMES[ending], ""
                continue
            (turn, role), (initial, fault) = self.turns[k], self.faults[k]
            text, k = self.texts.read(self.lengths[k]).decode(), k + 1
            new = None if edit == DELETE else role
            if edit == REROLE:
                ending = _NEXT[ending]
                new = _NAMES[ending]
            elif edit == KEEP:
                ending = _ENDINGS[initial]
            yield self.conv_id, turn, edit, fault, role, new, text
        self.texts.close()


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The edits that repair each conversation of `turns` (conv_id, turn, role, text), in order.

    One row for each edit: conv_id, turn, edit (K, D, R or I for keep, delete, rerole, insert), fault
    (blank, duplicate, truncated or null), old_role, role (null if deleted) and text. Turns are
    taken in the order of `turn`, nulls first, then of role and text; null roles and texts count as
    one space. Other columns are ignored. Each conv_id in `conversations` without any turn gives one
    row without an edit. All edits of a conversation lie in one partition, side by side, since
    each depends on those before; its texts stream through the task and are never held as a whole.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), blank("role"), blank("text"))
    if conversations is not None:
        missing = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "bigint"), ("role", "string"), ("text", "string"))]
        rows = rows.unionByName(conversations.select("conv_id", *missing))
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    ordered = rows.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1).sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits() -> Iterator[tuple]:
            current = None
            for batch in batches:
                for conv_id, turn, role, text, repeated in zip(*(column.to_pylist() for column in batch.columns)):
                    if current is None or current.conv_id != conv_id:
                        if current:
                            yield from current.edits()
                        current = _Conversation(conv_id)
                    if role is not None:
                        current.add(turn, role, text, repeated)
            if current:
                yield from current.edits()

        yield from _batches(edits(), schema)

    schema = _arrow_schema(turns.sparkSession, f"conv_id {kind}, {EDITS}")
    return ordered.mapInArrow(repair, f"conv_id {kind}, {EDITS}")


def _arrow_schema(spark, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], ddl).schema)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(held) >= _ROWS or size > HELD_BYTES:
            yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)


REPORT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string")


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation of `repair_conversations`: missing turn numbers, turns by
    fault, neighbours whose roles may not follow each other, cost, the edits' initials and the
    SHA-256 of the repaired turns (`role:text`, a line each)."""
    kind = edits.schema["conv_id"].dataType.simpleString()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            total = None
            for batch in batches:
                for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
                    if total is None or total.conv_id != conv_id:
                        if total:
                            yield total.row()
                        total = _Totals(conv_id)
                    total.add(*row)
            if total:
                yield total.row()

        yield from _batches(reports(), schema)

    schema = _arrow_schema(edits.sparkSession, f"conv_id {kind}, {REPORT}")
    return edits.mapInArrow(report, f"conv_id {kind}, {REPORT}")


class _Totals:
    def __init__(self, conv_id: object):
        self.conv_id, self.faults = conv_id, dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.turn = self.before = None
        self.numbers = self.illegal = self.cost = 0
        self.audit, self.repaired, self.empty = bytearray(), hashlib.sha256(), True

    def add(self, turn: int | None, edit: str | None, fault: str | None, old_role: str | None, role: str | None, text: str | None) -> None:
        if edit is None:
            return
        self.audit += edit.encode()
        self.cost += COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            self.illegal += self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au")
            self.before = old_role[:1]
            if turn is not None and turn != self.turn:
                self.first, self.turn, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        if edit != DELETE:
            self.repaired.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.numbers if self.numbers else 0
        return self.conv_id, gaps, *self.faults.values(), int(self.illegal), self.cost, self.audit.decode(), self.repaired.hexdigest()
