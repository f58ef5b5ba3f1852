"""File metadata sent to an outside document store, or printed, as a stream.

The store keeps one document for each repository and path. Its connector replaces or inserts by
these fields, so sending a batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.functions import events as E
from codeloom.operators import event_log as L
from codeloom.operators import store as S

#: Document identity, and what a write does to a document that is there.
UPSERT_OPTIONS = {"idFieldList": "repo,file_path", "operationType": "replace", "upsertDocument": "true"}


def newest_documents(batch: DataFrame) -> DataFrame:
    """One document for each repository and path in a batch of log records: its newest metadata."""
    metadata = L.metadata_records(batch.filter(F.col("topic") == E.TOPIC_METADATA))
    return S.newest_metadata_by_key(metadata).select(*S.COLLECTION_COLUMNS)


class DocumentStoreSink:
    """foreachBatch target that sends the newest metadata of each file through a connector on the
    cluster, MongoDB's unless another `format` is given. `options` name the server, database and
    collection."""

    def __init__(self, options: dict[str, str], format: str = "mongodb"):
        self.options, self.format = {**UPSERT_OPTIONS, **options}, format

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        newest_documents(batch).write.format(self.format).options(**self.options).mode("append").save()


def print_records(log_stream: DataFrame, checkpoint: str, rows: int = 20):
    """Start a stream that prints well-formed records as JSON lines, to watch a log while it grows."""
    writer = L.event_log_lines(log_stream).writeStream.format("console").options(numRows=str(rows), truncate="false")
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
