"""Jobs over the code-graph event log table `cpg_events`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codeloom.operators import element_counts as C
from codeloom.operators import event_log as L
from codeloom.operators import history as H
from codeloom.session import new_work_dir, read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cpg_events")


def quarantine_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected log records, written to a quarantine table and read back from there."""
    rejected, path = L.quarantine_events(_log(spark, tables_dir)), new_work_dir(spark, "quarantine")
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def decode_node_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.decode_node_events(_log(spark, tables_dir))


def decode_edge_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.decode_edge_events(_log(spark, tables_dir))


def decode_metadata_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.decode_metadata_events(_log(spark, tables_dir))


def decode_error_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.decode_error_events(_log(spark, tables_dir))


def node_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.node_records(_log(spark, tables_dir))


def edge_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.edge_records(_log(spark, tables_dir))


def verify_edge_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.verify_edge_ids(_log(spark, tables_dir))


def read_metadata_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of the metadata topic, read back from the log."""
    return L.read_event_log(_log(spark, tables_dir), "source.metadata")


def event_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.event_profile(_log(spark, tables_dir))


def top_node_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.top_node_kinds(_log(spark, tables_dir))


def file_event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.file_event_summary(_log(spark, tables_dir))


def event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.event_ids(_log(spark, tables_dir))


def commit_id_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.commit_id_diff(_log(spark, tables_dir))


def latest_metadata_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.latest_metadata_by_key(_log(spark, tables_dir))


def approx_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.approx_distinct_ids(_log(spark, tables_dir))


def approx_file_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.approx_file_size_quantiles(_log(spark, tables_dir))


def approx_top_callees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.approx_top_callees(_log(spark, tables_dir))


def largest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.largest_files(_log(spark, tables_dir))


def repo_metrics_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.repo_metrics_rollup(_log(spark, tables_dir))


def change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Functions that each file's latest commit changed, and those that call them."""
    return L.change_impact(_log(spark, tables_dir))


def _written(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def graph_history(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Between which commits each node and edge held, as written to `store` (a new folder).
    `graph_at` reads the graph as of a commit from there."""
    store = store or new_work_dir(spark, "history")
    versions, history = H.graph_history(_log(spark, tables_dir))
    _written(spark, versions, f"{store}/versions")
    return _written(spark, history, f"{store}/elements").drop("from_number", "to_number")


def graph_at(spark: SparkSession, store: str, commit_sha: str) -> DataFrame:
    """The ids of nodes and edges that each file published at `commit_sha` held then."""
    versions, history = (spark.read.parquet(f"{store}/{name}") for name in ("versions", "elements"))
    return H.graph_as_of(versions, history, versions.filter(versions.commit_sha == commit_sha))


def element_counts_by_level(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Distinct graph elements published for each repository, folder and day and all coarser levels,
    from the summaries stored at `store`."""
    summaries = _written(spark, C.element_summaries(_log(spark, tables_dir)), store or new_work_dir(spark, "element-summaries"))
    return C.element_counts(summaries)
