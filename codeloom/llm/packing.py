"""Packing documents into training sequences of fixed length with little padding.

Sum-of-squares packing: with N(g) the number of open sequences that have g free places, a
piece goes where the sum of N(g)^2 over all g becomes smallest. This keeps open sequences of
many different gaps at hand, so that most of them get filled to the last place.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.llm.tables import read_table, stored
from codeloom.llm.word_ids import encoded

SEQUENCE_LENGTH = 4096
END_OF_TEXT = 1
#: Pieces packed by one task; each such share leaves a few sequences partly empty.
SHARE_PIECES = 40_000


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = END_OF_TEXT) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of the pieces of each document's ids.

    The end id closes every document, an empty or null text too. Only documents longer than
    `length` are cut, into full pieces and a rest.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, ids in encoded(batch.column("text"), tokenizer, end_id):
                pieces = -(-np.diff(offsets) // length)
                of = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * length
                begin = offsets[of] + start
                end = np.minimum(begin + length, offsets[of + 1])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), end.tolist())]
                yield pa.record_batch(
                    [batch.column("doc_id").take(pa.array(first + of)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(end - begin), pa.array(sums, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by the sum-of-squares rule, longest first."""
    gaps = np.zeros(capacity + 1, np.int64)  # N(g); a full sequence isn't open
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    where, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Taking a gap g leaves g - size: the sum changes by 2 (N(g - size) - N(g) + 1).
        after = gaps[: capacity + 1 - size].copy()
        after[0] = -1  # a sequence filled up leaves no gap behind
        change = np.where(gaps[size:] > 0, after - gaps[size:], np.iinfo(np.int64).max)
        best = int(change.argmin())
        if gaps[size + best] > 0:
            sequence = open_at[size + best].pop()
            gaps[size + best] -= 1
        else:
            sequence, made, best = made, made + 1, capacity - size
        where[i], offset[i] = sequence, capacity - size - best
        if best:
            open_at[best].append(sequence)
            gaps[best] += 1
    return where, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, share: int = SHARE_PIECES) -> DataFrame:
    """Add sequence_id and offset to rows that have a `length` from 1 to `capacity`.

    Rows are dealt out evenly into shares of about `share` rows, each packed by one task, so
    no task grows with the corpus. Sequence ids are unique, with gaps; offsets have none.
    """
    pieces = stored(pieces, "pieces")
    shares = max(1, round(pieces.count() / share))
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shares)))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        where, offset = place(rows["length"].to_numpy(), capacity)
        rows["sequence_id"], rows["offset"] = rows.pop("_share") + shares * where, offset
        return rows

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_share").applyInPandas(fill, f"{columns}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences. Repeated rows are packed
    each; null texts count as empty; columns other than doc_id and text are ignored."""
    return pack(token_pieces(docs, tokenizer))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
