"""Per-group numbering and top-k that stay spread when one group holds much of the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeloom.session import cut_lineage


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, salt_buckets: int = 64) -> DataFrame:
    """Top k rows per group, ranked 1..k in `order`, in two stages.

    Stage one keeps the top k within (group, salt), so a hot group is sorted by many tasks in
    parallel; stage two ranks the at most k * salt_buckets survivors of each group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    stage1 = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return stage1.withColumn("rank", F.row_number().over(w2).cast("int")).filter(F.col("rank") <= k)


def number_within_groups(df: DataFrame, group: str, key: Column, out: str = "position", partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each group in `key` order, for distinct keys.

    A global range partitioning on (group, key) splits even a huge group over many tasks. Its
    borders are sampled anew each time it runs, so the slices are stored before they are numbered.
    Each task numbers its own slice; a small table of per-slice counts gives every slice
    its starting offset within the group.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_key", key)
    ranged = cut_lineage(keyed.repartitionByRange(n, F.col(group), F.col("_key")).withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", group).orderBy("_key"))
    )
    counts = local.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    return (
        local.join(offsets, ["_pid", group])
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_offset", "_key")
    )
