"""Jobs that merge the event log into the graph stores and the metadata collection, and
that answer questions over the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codeloom.operators import event_log as L
from codeloom.operators import graph_queries as G
from codeloom.operators import store as S
from codeloom.session import cut_lineage, new_work_dir, read_table
from codeloom.sources.versioned_table import VersionedTable


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _saved(spark: SparkSession, merged: DataFrame, name: str, store: str | None, batch_id: int) -> DataFrame:
    """Commit `merged` as the next version of the table at `store` and read it back from there.
    A batch id that is already committed changes nothing; without a store a new one is made."""
    table = VersionedTable(spark, store or new_work_dir(spark, name), merged.schema)
    table.commit(merged, batch_id)
    return table.read()


def upsert_graph_nodes(spark: SparkSession, tables_dir: str, store: str | None = None, batch_id: int = 0) -> DataFrame:
    """The node table after merging the node records of the log, as written to `store`."""
    merged = S.upsert_graph_nodes(_t(spark, tables_dir, "cpg_node_state"), _t(spark, tables_dir, "cpg_events"))
    return _saved(spark, merged, "nodes", store, batch_id)


def upsert_graph_edges(spark: SparkSession, tables_dir: str, store: str | None = None, batch_id: int = 0) -> DataFrame:
    """The edge table after merging the edge records of the log, as written to `store`."""
    merged = S.upsert_graph_edges(
        _t(spark, tables_dir, "cpg_node_state"), _t(spark, tables_dir, "cpg_edge_state"), _t(spark, tables_dir, "cpg_events")
    )
    return _saved(spark, merged, "edges", store, batch_id)


def attach_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.attach_edges(_t(spark, tables_dir, "cpg_node_state"), _t(spark, tables_dir, "cpg_events"))


def merge_node_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.merge_node_properties(_t(spark, tables_dir, "cpg_node_state"), _t(spark, tables_dir, "cpg_events"))


def graph_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.graph_counts(
        _t(spark, tables_dir, "cpg_node_state"), _t(spark, tables_dir, "cpg_edge_state"), _t(spark, tables_dir, "cpg_events")
    )


def prune_stale_graph(spark: SparkSession, tables_dir: str, store: str | None = None, batch_id: int = 0) -> DataFrame:
    """Stored ids that their file's latest version no longer has. Given a `store`, its nodes and
    edges tables are written anew without them."""
    nodes, edges = _graph(spark, tables_dir)
    stale = S.prune_stale_graph(nodes, edges, _t(spark, tables_dir, "cpg_events"))
    if store:
        stale = cut_lineage(stale)
        for name, left in zip(("nodes", "edges"), S.apply_prune(nodes, edges, stale)):
            _saved(spark, left, name, f"{store}/{name}", batch_id)
    return stale


def dangling_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.dangling_edges(_t(spark, tables_dir, "cpg_node_state"), _t(spark, tables_dir, "cpg_edge_state"))


def dedupe_metadata_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.dedupe_metadata_docs(_t(spark, tables_dir, "file_metadata_docs"), _t(spark, tables_dir, "code_repos"))


def upsert_file_metrics(spark: SparkSession, tables_dir: str, store: str | None = None, batch_id: int = 0) -> DataFrame:
    """The metadata collection after merging the metadata topic of the log, as written to `store`."""
    stored = S.latest_stored_document(_t(spark, tables_dir, "file_metadata_docs"))
    merged = S.upsert_file_metrics(stored, L.metadata_records(_t(spark, tables_dir, "cpg_events")))
    return _saved(spark, merged.select(*S.COLLECTION_COLUMNS, "from_event"), "metadata", store, batch_id)


def _graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, tables_dir, "cpg_node_state"), _t(spark, tables_dir, "cpg_edge_state")


def call_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.call_graph(*_graph(spark, tables_dir))


def neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.neighbors(*_graph(spark, tables_dir))


def call_fan_in_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.call_fan_in_out(*_graph(spark, tables_dir))


def recursive_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.recursive_functions(*_graph(spark, tables_dir))


def transitive_callees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.transitive_callees(*_graph(spark, tables_dir))


def graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.graph_components(*_graph(spark, tables_dir))


def call_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.call_rank(*_graph(spark, tables_dir))


def ast_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.ast_depth(*_graph(spark, tables_dir))


def orphan_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.orphan_nodes(*_graph(spark, tables_dir))


def data_flow_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.data_flow_reach(*_graph(spark, tables_dir))


def call_rank_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.call_rank_by_repo(*_graph(spark, tables_dir))


def files_to_republish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose latest published version is not completely in the stores."""
    return L.files_to_republish(_t(spark, tables_dir, "cpg_events"), *_graph(spark, tables_dir), _t(spark, tables_dir, "file_metadata_docs"))
