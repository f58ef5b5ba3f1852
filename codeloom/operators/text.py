"""Text-level operators over source rows: normalization, metrics, exact and near copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.functions import hashing as H
from codeloom.session import cut_lineage

SIMPLE_LINE_BREAK = r"\r\n|\r|\n"


def normalize_source_text(sources: DataFrame) -> DataFrame:
    return sources.filter(F.col("text").isNotNull()).select("file_id", H.normalize_text("text").alias("normalized_text"))


def text_metrics(read: DataFrame) -> DataFrame:
    """UTF-8 size, line count and content hash (path plus normalized text) of each read text."""
    return read.filter(F.col("text").isNotNull()).select(
        "file_id", "file_path",
        F.octet_length("text").cast("bigint").alias("file_size_bytes"),
        H.line_count("text").alias("line_count"),
        H.content_hash("file_path", "text").alias("content_hash"),
    )


def duplicate_sources(sources: DataFrame) -> DataFrame:
    """Normalized texts held by two or more locations (repo:path); copies de-duplicated first."""
    norm = sources.filter(F.col("text").isNotNull()).select(
        "repo", F.concat_ws(":", "repo", "file_path").alias("location"), H.normalize_text("text").alias("n")
    ).filter(F.length("n") > 0)
    keyed = norm.select(F.sha1("n").alias("text_sha1"), "repo", "location").distinct()
    grouped = keyed.groupBy("text_sha1").agg(
        F.count(F.lit(1)).alias("n_locations"),
        F.count_distinct("repo").alias("n_repos"),
        F.array_sort(F.collect_list("location")).alias("locations"),
    )
    return grouped.filter(F.col("n_locations") >= 2)


def near_duplicate_files(sources: DataFrame, threshold: float = 0.9, bands: int = 20, rows_per_band: int = 10,
                         min_lines: int = 5) -> DataFrame:
    """Pairs of files whose sets of stripped, non-empty lines have Jaccard index >= threshold.

    Files with identical line sets are grouped first (their pairs have index 1). Distinct
    sets are compared by MinHash locality-sensitive hashing: `bands` bands of
    `rows_per_band` minimum hashes, computed with Spark higher-order functions; sets sharing
    a band bucket are candidates, and every candidate's index is computed exactly. With the
    defaults a pair at 0.9 is found with probability above 0.999; the exact check keeps only
    pairs at or above the threshold.
    """
    lines = sources.filter(F.col("text").isNotNull()).select(
        "file_id", F.explode(F.split("text", SIMPLE_LINE_BREAK, -1)).alias("line")
    ).select(
        "file_id",
        F.regexp_replace("line", rf"\A{H.WHITESPACE_CLASS}+|{H.WHITESPACE_CLASS}+\z", "").alias("line"),
    ).filter(F.length("line") > 0)
    sets = lines.select("file_id", F.xxhash64("line").alias("h")).distinct().groupBy("file_id").agg(
        F.array_sort(F.collect_list("h")).alias("hs")
    ).filter(F.size("hs") >= min_lines).withColumn("set_key", F.sha1(F.array_join(F.col("hs").cast("array<string>"), ",")))

    # One row for each distinct set from here on, however many files have it.
    sets = cut_lineage(sets)
    members = sets.select("set_key", "file_id")
    distinct = cut_lineage(sets.groupBy("set_key").agg(F.any_value("hs").alias("hs")))

    k = bands * rows_per_band
    sig = distinct.select(
        "set_key",
        F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.array_min(F.transform("hs", lambda h: F.xxhash64(h, i)))).alias("mh"),
    )
    banded = sig.select(
        "set_key",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                 lambda b: F.xxhash64(b, F.slice("mh", b * rows_per_band + 1, rows_per_band)))).alias("band", "bucket"),
    )
    a, b = banded.alias("a"), banded.alias("b")
    cand = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.set_key") < F.col("b.set_key"))).select(
        F.col("a.set_key").alias("ra"), F.col("b.set_key").alias("rb")
    ).distinct()
    scored = cand.join(distinct.select(F.col("set_key").alias("ra"), F.col("hs").alias("ha")), "ra").join(
        distinct.select(F.col("set_key").alias("rb"), F.col("hs").alias("hb")), "rb"
    ).withColumn("inter", F.size(F.array_intersect("ha", "hb"))).withColumn(
        "similarity", F.col("inter") / (F.size("ha") + F.size("hb") - F.col("inter"))
    ).filter(F.col("similarity") >= threshold).select("ra", "rb", "similarity")

    cross = scored.join(members.select(F.col("set_key").alias("ra"), F.col("file_id").alias("fa")), "ra").join(
        members.select(F.col("set_key").alias("rb"), F.col("file_id").alias("fb")), "rb"
    ).select(F.least("fa", "fb").alias("file_a"), F.greatest("fa", "fb").alias("file_b"), "similarity")
    m1, m2 = members.alias("m1"), members.alias("m2")
    same = m1.join(m2, (F.col("m1.set_key") == F.col("m2.set_key")) & (F.col("m1.file_id") < F.col("m2.file_id"))).select(
        F.col("m1.file_id").alias("file_a"), F.col("m2.file_id").alias("file_b"), F.lit(1.0).alias("similarity")
    )
    return cross.unionByName(same)
