"""Apply node and edge events from the log to the graph stores, nodes before edges.

Per micro-batch: the node records are added to the node table; then this batch's edge records and
the edges still pending from earlier batches are split by whether both endpoints are now stored
nodes. All go to the edge table, marked as attached or not; those that aren't attached are looked at
again in the next batch. A batch writes only what it brings and what still waits. Of several records
of an id the newest counts (by event time, log time and offset), which is settled on reading. Each
batch has a folder of its own, so that a retried batch takes the place of its first try. A stream
that runs for long gathers many folders; start a new store from its `graph` now and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.functions import events as E
from codeloom.operators import store as S
from codeloom.streaming.metadata_stream import quarantine_batch
from codeloom.streaming.sources import finished_batches, read_batches

ORDER_T = "struct<has_ts:boolean,ts:timestamp,log_ts:timestamp,log_offset:bigint,log_partition:int>"
NODE_DDL = f"element_id string, kind string, label string, file_path string, repo string, commit_sha string, _order {ORDER_T}, batch_id bigint"
EDGE_DDL = (f"edge_id string, source_id string, target_id string, edge_type string, file_path string, repo string, "
            f"commit_sha string, _order {ORDER_T}, batch_id bigint, attached boolean")


def _newest(rows: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per key the row with the largest order; rows without an order always lose."""
    rank = F.struct(F.col("_order").isNotNull(), F.col("_order"))
    return rows.groupBy(key).agg(F.max_by(F.struct(*fields), rank).alias("r")).select(key, "r.*")


class GraphStoreSink:
    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.spark, self.nodes_path, self.edges_path, self.quarantine_path = spark, f"{root}/nodes", f"{root}/edges", f"{root}/quarantine"

    def _last_batch(self) -> int | None:
        """Edges are written last, so a batch with edges is complete."""
        return max(finished_batches(self.spark, self.edges_path), default=None)

    def _write(self, batch_id: int, nodes: DataFrame | None = None, edges: DataFrame | None = None) -> None:
        for rows, path, parts in ((nodes, self.nodes_path, []), (edges, self.edges_path, ["attached"])):
            if rows is not None:
                rows.write.mode("overwrite").option("compression", "zstd").partitionBy(*parts).parquet(f"{path}/batch_id={batch_id}")

    def _nodes(self) -> DataFrame:
        return read_batches(self.spark, self.nodes_path, NODE_DDL)

    def _edges(self) -> DataFrame:
        return read_batches(self.spark, self.edges_path, EDGE_DDL)

    def _pending(self) -> DataFrame:
        """Edges that were not attached by the last batch."""
        return self._edges().filter(~F.col("attached") & (F.col("batch_id") == F.lit(self._last_batch())))

    def seed(self, node_state: DataFrame, edge_state: DataFrame) -> None:
        """Start the stores from the given rows, unless they were started before."""
        if self._last_batch() is None:
            order = F.lit(None).cast(ORDER_T).alias("_order")
            self._write(-1, node_state.select("element_id", *S.NODE_FIELDS, order), edge_state.select("edge_id", *S.EDGE_FIELDS, order, F.lit(True).alias("attached")))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        last = self._last_batch()
        if last is not None and last >= batch_id:
            return
        graph_topics = batch.filter(F.col("topic").isin(E.TOPIC_NODES, E.TOPIC_EDGES))
        quarantine_batch(graph_topics, self.quarantine_path, batch_id)
        # Nodes first.
        self._write(batch_id, nodes=S.node_records(graph_topics).select("element_id", *S.NODE_FIELDS, "_order"))
        # Then this batch's edges together with those still pending.
        columns = ["edge_id", *S.EDGE_FIELDS, "_order"]
        waiting = self._pending().select(*columns).unionByName(S.edge_records(graph_topics).select(*columns))
        ids = self._nodes().select("element_id").distinct()
        ends = [ids.select(F.col("element_id").alias(end), F.lit(True).alias(f"_{end}")) for end in ("source_id", "target_id")]
        flagged = waiting.join(ends[0], "source_id", "left").join(ends[1], "target_id", "left")
        self._write(batch_id, edges=flagged.select(*columns, F.expr("_source_id IS NOT NULL AND _target_id IS NOT NULL").alias("attached")))

    def graph(self) -> DataFrame:
        """One row per stored id: entity, id, kind, repo, file_path, commit_sha, endpoints."""
        nodes = _newest(self._nodes(), "element_id", S.NODE_FIELDS).select(
            F.lit("node").alias("entity"), F.col("element_id").alias("id"), "kind", "repo", "file_path", "commit_sha",
            F.lit(None).cast("string").alias("source_id"), F.lit(None).cast("string").alias("target_id"),
        )
        edges = _newest(self._edges().filter("attached"), "edge_id", S.EDGE_FIELDS).select(
            F.lit("edge").alias("entity"), F.col("edge_id").alias("id"), F.col("edge_type").alias("kind"), "repo",
            "file_path", "commit_sha", "source_id", "target_id",
        )
        return nodes.unionByName(edges)

    def still_pending(self) -> DataFrame:
        """Edges still waiting for an endpoint, one row per edge id, with what is missing."""
        ids = self._nodes().select("element_id").distinct()
        waiting = self._pending().groupBy("edge_id").agg(F.first("source_id").alias("source_id"), F.first("target_id").alias("target_id"))
        flagged = waiting.join(ids.select(F.col("element_id").alias("source_id"), F.lit(True).alias("s")), "source_id", "left").join(
            ids.select(F.col("element_id").alias("target_id"), F.lit(True).alias("t")), "target_id", "left"
        )
        missing = F.when(F.col("s").isNull() & F.col("t").isNull(), "both").when(F.col("s").isNull(), "source").when(F.col("t").isNull(), "target")
        return flagged.select("edge_id", "source_id", "target_id", missing.alias("missing")).filter(F.col("missing").isNotNull())


def run_graph_stream(log_stream: DataFrame, sink: GraphStoreSink, checkpoint: str, available_now: bool = True):
    writer = log_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
