"""Packing documents into training sequences as they come, with few sequences open at a time.

Each partition keeps a fixed number of open sequences. A document goes where it leaves the
smallest gap. When it fits nowhere, the fullest sequence is topped up with the document's first
ids and given out, so that only what is open at the end of a partition lacks ids. Those leftovers
are merged within the partition, and what then remains of each partition is merged across all.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codeloom.llm.tables import read_table, stored
from codeloom.llm.word_ids import encoded

SEQUENCE_LENGTH = 4096
END_OF_TEXT = 2
#: Sequences open at once in a partition.
OPEN_SEQUENCES = 64


class Piece(NamedTuple):
    """`ids` from place `start` of a document with `doc_tokens` ids."""

    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class OpenSequences:
    """Places pieces one by one; `done` collects the pieces of each full sequence."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most, self.made = capacity, most, 0
        self.gaps: list[tuple[int, int]] = []  # (free places, number) of each open sequence, ascending
        self.pieces: dict[int, list[Piece]] = {}
        self.done: list[list[Piece]] = []

    def _put(self, piece: Piece, gap: int, sequence: int) -> None:
        self.pieces.setdefault(sequence, []).append(piece)
        if gap > len(piece.ids):
            insort(self.gaps, (gap - len(piece.ids), sequence))
        else:
            self.done.append(self.pieces.pop(sequence))

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.capacity:
            full, piece = piece.cut(self.capacity)
            self.done.append([full])
        while len(piece.ids):
            best = bisect_left(self.gaps, (len(piece.ids), -1))
            if best < len(self.gaps):
                self._put(piece, *self.gaps.pop(best))
                return
            if len(self.gaps) < self.most:
                self.made += 1
                self._put(piece, self.capacity, self.made)
                return
            gap, sequence = self.gaps.pop(0)
            head, piece = piece.cut(gap)
            self._put(head, gap, sequence)

    def merge(self) -> list[Piece]:
        """Fill the fullest open sequences from the emptiest; the pieces of the last one remain."""
        while len(self.gaps) > 1:
            gap, sequence = self.gaps.pop(0)
            left, giver = self.gaps.pop()
            piece = self.pieces[giver].pop()
            head, rest = piece.cut(min(gap, len(piece.ids)))
            if len(rest.ids):
                self.pieces[giver].append(rest)
            if self.pieces[giver]:
                insort(self.gaps, (left + len(head.ids), giver))
            self._put(head, gap, sequence)
        return [piece for _, sequence in self.gaps for piece in self.pieces.pop(sequence)]


def _rows(placed: list[tuple[Piece, int, int]], kind: pa.DataType) -> dict[str, pa.Array]:
    """Columns of pieces with their sequence and offset."""
    pieces = [piece for piece, _, _ in placed]
    numbers = {
        "start": [p.start for p in pieces], "length": [len(p.ids) for p in pieces], "ids_crc32": [zlib.crc32(p.ids) for p in pieces],
        "doc_tokens": [p.doc_tokens for p in pieces], "sequence_id": [s for _, s, _ in placed], "offset": [o for _, _, o in placed],
    }
    return {"doc_id": pa.array([p.doc_id for p in pieces], kind)} | {name: pa.array(values, pa.int64()) for name, values in numbers.items()}


def _in_order(pieces: list[Piece], sequence: int) -> list[tuple[Piece, int, int]]:
    offsets = np.cumsum([0] + [len(p.ids) for p in pieces]).tolist()
    return [(piece, sequence, offset) for piece, offset in zip(pieces, offsets)]


def pack_online(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH, open_sequences: int = OPEN_SEQUENCES, end_id: int = END_OF_TEXT) -> DataFrame:
    """One row for each piece of a document: doc_id, start (its document's ids before it), length,
    ids_crc32, doc_tokens, sequence_id and offset (its place there).

    `end_id` closes every document; null and empty texts hold nothing else. All sequences have
    `capacity` ids but for the last few, which hold the rest in lengths that are powers of two,
    so that none needs padding. Sequence ids are unique, with gaps. Repeated rows are packed
    each; columns other than doc_id and text are ignored; no documents give no sequences.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, part, made, of_id = OpenSequences(capacity, open_sequences), 0, 0, None

        def full() -> pa.RecordBatch:
            nonlocal made
            placed = [row for k, pieces in enumerate(opened.done, made) for row in _in_order(pieces, (part << 32) + k)]
            made += len(opened.done)
            opened.done = []
            rows = _rows(placed, of_id)
            return pa.record_batch(rows | {"part": pa.nulls(len(placed), pa.int32()), "ids": pa.nulls(len(placed), pa.binary())})

        for batch in batches:
            of_id = batch.column("doc_id").type
            part = batch.column("part")[0].as_py() if batch.num_rows else part
            for first, offsets, ids in encoded(batch.column("text"), tokenizer, end_id):
                names = batch.column("doc_id").slice(first, len(offsets) - 1).to_pylist()
                for name, a, b in zip(names, offsets.tolist(), offsets[1:].tolist()):
                    # A copy, so that an open sequence doesn't hold on to the whole batch.
                    opened.add(Piece(name, 0, ids[a:b].copy() if b - a < capacity else ids[a:b], b - a))
                yield full()
        if of_id is not None:
            rest = _in_order([p._replace(ids=p.ids.copy()) for p in opened.merge()], 0)
            yield full()
            yield pa.record_batch(_rows(rest, of_id) | {"part": pa.array([part] * len(rest), pa.int32()), "ids": pa.array([p.ids.tobytes() for p, _, _ in rest], pa.binary())})

    numbered = docs.select("doc_id", "text", F.spark_partition_id().alias("part"))
    packed = stored(numbered.mapInArrow(pack, f"{columns}, part int, ids binary"), "packed-online")
    rest = packed.filter("part IS NOT NULL")

    # What remains of the partitions, less than one sequence each, forms one run of ids.
    of_part = rest.groupBy("part").agg(F.sum("length").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    places = of_part.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(everywhere).alias("total"))
    placed = rest.join(places, "part").withColumn("at", F.col("before") + F.col("offset"))

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                piece = Piece(row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4"), row["doc_tokens"])
                at = row["at"]
                while len(piece.ids):
                    first, size = sequence_at(at, row["total"], capacity)
                    head, piece = piece.cut(min(len(piece.ids), first + size - at))
                    out.append((head, -1 - first, at - first))
                    at += len(head.ids)
            yield pa.record_batch(_rows(out, batch.column("doc_id").type))

    return packed.filter("part IS NULL").select(*[c.split()[0] for c in columns.split(", ")]).unionByName(
        placed.select("doc_id", "start", "doc_tokens", "ids", "at", "total").mapInArrow(cut_up, columns))


def sequence_at(at: int, total: int, capacity: int) -> tuple[int, int]:
    """First place and length of the sequence around place `at` when `total` ids are cut into
    sequences of `capacity` and the rest into powers of two, longest first."""
    first, size = at // capacity * capacity, capacity
    while first + size > total:
        size = 1 << ((total - first).bit_length() - 1)
        if at >= first + size:
            first, size = first + size, capacity
    return first, size


def packed_as_they_come(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences packed in one pass."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_online(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
