"""From raw documents to packed training sequences, a stage at a time.

Every stage works on all rows that the one before it kept. Between stages the documents lie in
Parquet files on shared storage, so a lost executor costs only work of the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from codeloom.llm.exact_dedup import without_copies, without_rejected
from codeloom.llm.mixing import mixture
from codeloom.llm.near_dedup import near_duplicates
from codeloom.llm.packing import pack_documents
from codeloom.llm.quality import quality_scores
from codeloom.llm.tables import read_table, stored


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, takes for good."""
    scores = quality_scores(docs, read_table(spark, sf_dir, "labels"))
    return without_rejected(docs, scores.selectExpr("doc_id", "predicted = 1 AS kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near duplicates."""
    return without_rejected(docs, near_duplicates(docs))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in such numbers of copies that sources, languages and topics have their target
    shares of tokens."""
    return mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", reject_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns what the last one gives."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
