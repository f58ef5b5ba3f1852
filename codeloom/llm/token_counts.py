"""Token counts of documents, without keeping any token."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.llm.encoding import length_encoder
from codeloom.llm.tables import read_table

CONTEXT_LIMIT = 1024


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = CONTEXT_LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens) per row.

    `tokenizer` is the path of a tokenizers JSON file that every executor can read. Null texts
    count as empty: no bytes, no tokens. Repeated rows are counted each; other columns of
    `docs` are ignored.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = length_encoder(tokenizer)
        for batch in batches:
            texts = batch.column("text")
            yield pa.record_batch([
                batch.column("doc_id"),
                pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                pa.array(encode(texts.to_pylist()), pa.int64()),
            ], names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(lengths, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document under the byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
