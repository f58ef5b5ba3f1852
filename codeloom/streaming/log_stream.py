"""Streams over the raw log: removing republished copies, and hourly event-time counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.operators import event_log as L
from codeloom.sources.versioned_table import VersionedTable
from codeloom.streaming.sources import read_batches

FIRST_COPIES_DDL = "copy_key binary, topic string, msg_key string, value string, log_partition int, log_offset bigint, log_ts timestamp, batch_id bigint"
PLACE = ["log_ts", "topic", "log_partition", "log_offset"]


def copy_key() -> "F.Column":
    """Identity of a record's content: topic, key (null keys equal) and value, byte for byte."""
    return F.unhex(F.sha2(F.concat_ws("\u0000", F.col("topic"), F.coalesce(F.concat(F.lit("k"), "msg_key"), F.lit("n")), F.col("value")), 256))


def _first_copy() -> "F.Column":
    """The record that stands first in the log: by log_ts, then topic, log_partition, log_offset."""
    return F.min(F.struct(*PLACE, *[c for c in L.LOG_COLUMNS if c not in PLACE]))


def first_copies(log_stream: DataFrame) -> DataFrame:
    """The first copy of each record. Of a stream: so far, given out again whenever an earlier one arrives.

    On a stream, Spark's state store keeps the first copy of every record whole and without a time
    limit, since copies can be any time apart. `DedupeSink` does without: it takes a stream as it is
    and finds the first copies of each batch.
    """
    return log_stream.withColumn("copy_key", copy_key()).groupBy("copy_key").agg(_first_copy().alias("r")).select("r.*")


class DedupeSink:
    """foreachBatch target holding the first copy of each record, whatever order they arrive in.

    Takes the log itself or the output of `first_copies`. Each batch adds a folder with its first
    copies, unless an earlier batch has an earlier one. To find out, only the keys and places of
    stored records are read, and nothing stored is written again. A retried batch takes the place of
    its first try.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root.rstrip('/')}/first"

    def _stored(self) -> DataFrame:
        return read_batches(self.spark, self.path, FIRST_COPIES_DDL)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        place = F.struct(*PLACE)
        before = self._stored().filter(F.col("batch_id") != batch_id).groupBy("copy_key").agg(F.min(place).alias("_before"))
        first = first_copies(batch).withColumn("copy_key", copy_key()).join(before, "copy_key", "left")
        news = first.filter(F.col("_before").isNull() | (place < F.col("_before"))).drop("_before")
        # Records of a time resemble each other, which makes the files smaller.
        news.sortWithinPartitions(*PLACE).write.mode("overwrite").option("compression", "zstd").parquet(f"{self.path}/batch_id={batch_id}")

    def result(self) -> DataFrame:
        stored = self._stored()
        first = stored.groupBy("copy_key").agg(F.min(F.struct(*PLACE, "batch_id")).alias("r")).select("copy_key", "r.batch_id")
        return stored.join(first, ["copy_key", "batch_id"], "left_semi").select(*L.LOG_COLUMNS)


def hourly_counts(log_stream: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Streaming per (topic, hour of event time, file) record counts, with a watermark that
    admits records up to `lateness` late."""
    wf = L.well_formed_records(log_stream)
    ev = wf.select("topic", "event_ts", L.E.json_str("$.repo").alias("repo"), L.E.json_str("$.file_path").alias("file_path")).filter(
        F.col("event_ts").isNotNull()
    )
    return ev.withWatermark("event_ts", lateness).groupBy(
        "topic", F.window("event_ts", "1 hour").alias("w"), "repo", "file_path"
    ).agg(F.count(F.lit(1)).alias("records"))


class HourlyCountsSink:
    """foreachBatch target for update-mode hourly counts: replace updated groups by key."""

    DDL = "topic string, window_start timestamp, repo string, file_path string, records bigint"

    def __init__(self, spark: SparkSession, root: str):
        self.keys = ["topic", "window_start", "repo", "file_path"]
        self.table = VersionedTable(spark, f"{root.rstrip('/')}/hourly", self.DDL, self.keys)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        updates = batch.select("topic", F.col("w.start").alias("window_start"), "repo", "file_path", "records")
        self.table.replace(updates, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().groupBy("topic", "window_start").agg(
            F.sum("records").alias("records"), F.count(F.lit(1)).alias("files")
        )
