"""Exact de-duplication by merging runs of text digests along a tree.

Every input partition gives a run: its distinct digests with the id to keep and the number of
rows. Runs merge a few at a time, level by level, and each level keeps one row for a digest,
so copies meet early and a text with very many copies never gathers in one task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.llm.tables import read_table, stored

#: Runs merged into one at each level.
FAN_IN = 8


def lower_ascii(text: Column) -> Column:
    """`text` with A-Z lower-cased and all else as it is; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # Of a text of single-byte characters lower() changes nothing but A-Z, and is faster.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def merge_runs(digests: DataFrame, keep: str = "largest", fan_in: int = FAN_IN) -> DataFrame:
    """One row (digest, n_bytes, keep_id, group_size) for each digest of (run, doc_id, digest, n_bytes).

    Texts count as equal when both their SHA-256 and their length agree, at every level.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    runs = digests.groupBy("run", "digest", "n_bytes").agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    left = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        runs = runs.groupBy((F.floor(F.col("run") / fan_in)).cast("int").alias("run"), "digest", "n_bytes").agg(
            best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
        left = -(-left // fan_in)
    return runs.drop("run")


def exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row of `docs`.

    Texts are equal when identical after lower-casing A-Z; a null text is an empty one. Of
    equal texts the row with the largest (or smallest) doc_id stays. Repeated ids are rows of
    their own and stay or go together; null ids stay only among themselves. Other columns of
    `docs` are ignored.
    """
    text = lower_ascii(F.col("text"))
    digests = stored(
        docs.select("doc_id", text.alias("_t")).select(
            F.spark_partition_id().alias("run"), "doc_id", F.unhex(F.sha2(F.encode("_t", "UTF-8"), 256)).alias("digest"),
            F.octet_length("_t").alias("n_bytes"),
        ),
        "digests",
    )
    copied = stored(merge_runs(digests, keep).filter("group_size > 1"), "copied-texts")
    return digests.join(copied, ["digest", "n_bytes"], "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.when(F.col("group_size").isNull(), True).otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_rejected(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of `docs` whose id `decisions` (doc_id, kept) doesn't turn down.

    Only ids turned down are looked up, so the texts stay where they are as long as these ids
    are few enough to broadcast. Rows with a null id can't be named and stay.
    """
    rejected = stored(decisions.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).filter("NOT kept").select("doc_id"), "rejected-ids")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of `docs` for each distinct text, as exact_duplicates chooses it; of rows that
    repeat its id as well, any one."""
    decisions = stored(exact_duplicates(docs).select("doc_id", "kept"), "copy-decisions")
    repeated = stored(decisions.filter("kept AND doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    rest = without_rejected(docs, decisions)
    if repeated.isEmpty():
        return rest
    single = rest.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return rest.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(single)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays: the one with the largest id."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
