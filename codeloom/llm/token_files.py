"""Token ids of a corpus as ORC files in document order.

ORC stores integer columns run-length encoded, with minima and maxima for every stripe and
row group and a Bloom filter on the document ids. A reader takes stripes in parallel and
skips those that can't hold the documents it wants.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codeloom.llm.tables import new_work_dir, read_table, stored
from codeloom.llm.word_ids import encoded

END_OF_TEXT = 2
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.create.index": "true", "compression": "zstd"}


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_OF_TEXT) -> None:
    """Encode every whole text and write (part, doc_id, part_start, n_tokens, token_ids) to `path`.

    Each file holds a range of ids in ascending order, and the files follow each other in name
    order. `part` numbers the files; `part_start` counts the ids before the document in its
    file. Null texts count as empty and give the end id alone. Rows with a null doc_id come
    first, repeated ids side by side; other columns of `docs` are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            for first, offsets, ids in encoded(batch.column("text"), tokenizer, end_id):
                rows = batch.slice(first, len(offsets) - 1)
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.view("<i4")))
                yield pa.record_batch(
                    [rows.column("part"), rows.column("doc_id"), pa.array(before + offsets[:-1]), pa.array(np.diff(offsets)), lists],
                    names=["part", "doc_id", "part_start", "n_tokens", "token_ids"])
                before += len(ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    numbered = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text")
    files = numbered.mapInArrow(encode, f"part int, doc_id {kind}, part_start bigint, n_tokens bigint, token_ids array<int>")
    files.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and token_ids of each document."""
    files = spark.read.orc(path)
    # One row for each file: a running total over them places each file in the corpus.
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # Stored, so that its small size is known and the ids needn't be shuffled for the join.
    return files.join(stored(offsets, "file-offsets"), "part").select("doc_id", (F.col("_before") + F.col("part_start")).alias("start"), "n_tokens", "token_ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace token_ids by ids_crc32, the CRC-32 of the ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            values, at = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(sums, pa.int64())], names=[*kept, "ids_crc32"])

    kept = [c for c in tokens.columns if c != "token_ids"]
    columns = ", ".join(f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in kept)
    return tokens.mapInArrow(check, f"{columns}, ids_crc32 bigint")


def token_file_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of every document, read them back and give each document's
    place, length and checksum as found in the files."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"), path)
    return with_checksums(read_token_files(spark, path))
