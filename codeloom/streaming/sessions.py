"""Sessions of publishing: stretches of activity in a repository without a long pause.

A late record can lengthen a session or join two. The first and last event of each day, repository
and file are therefore stored, in which a late record changes one row, and sessions are read off
these days: events of one day are always less than a day apart. The stream itself keeps no state, so
that records count however late they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codeloom.operators import event_log as L
from codeloom.sources.versioned_table import VersionedTable

#: A pause of this length or more ends a session.
PAUSE = "24 hours"


def daily_activity(log_stream: DataFrame) -> DataFrame:
    """The repository, file, day and time of each event, as a span of one record that `ActivitySink`
    adds to those of its day."""
    events = L.well_formed_records(log_stream).select("event_ts", L.E.json_str("$.repo").alias("repo"), L.E.json_str("$.file_path").alias("file_path"))
    return events.filter("event_ts IS NOT NULL").select(
        "repo", "file_path", F.window("event_ts", "1 day")["start"].alias("day"), F.col("event_ts").alias("first"), F.col("event_ts").alias("last"), F.lit(1).cast("bigint").alias("records"))


def _by_day(spans: DataFrame) -> DataFrame:
    return spans.groupBy("repo", "file_path", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("records").alias("records"))


def sessions(activity: DataFrame, pause: str = PAUSE) -> DataFrame:
    """repo, session_start, session_end, records and files of each session. `activity` holds the first
    and last event of files within spans shorter than the pause, such as `daily_activity` gives."""
    by_day = activity.groupBy("repo", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("repo").orderBy("day")
    starts = F.coalesce(F.col("first") >= F.lag("last").over(in_order) + F.expr(f"INTERVAL {pause}"), F.lit(True))
    numbered = by_day.withColumn("starts", starts.cast("int")).select("repo", "day", F.sum("starts").over(in_order).alias("session"))
    return activity.join(numbered, ["repo", "day"]).groupBy("repo", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("records").alias("records"), F.count_distinct("file_path").alias("files")
    ).drop("session")


class ActivitySink:
    """foreachBatch target for `daily_activity`: adds a batch's events to the days stored."""

    DDL = "repo string, file_path string, day timestamp, first timestamp, last timestamp, records bigint"

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, f"{root.rstrip('/')}/activity", self.DDL, ["repo", "file_path", "day"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.update(_by_day(batch), lambda stored, new: _by_day(stored.unionByName(new)), batch_id)

    def result(self) -> DataFrame:
        return sessions(self.table.read())
