import os

import pytest

from codeloom.operators import store as St
from codeloom.operators import store_sql as S
from codeloom.plans import store_jobs as J
from tests.compare import assert_same
from tests.conftest import data_root

NAMES = ["upsert_graph_nodes", "upsert_graph_edges", "attach_edges", "graph_counts", "dangling_edges",
         "dedupe_metadata_docs", "upsert_file_metrics", "call_graph", "neighbors", "call_fan_in_out", "recursive_functions"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_store_query_matches_reference_sql(spark, folder, name):
    tables = os.path.join(data_root(), folder)
    assert_same(getattr(J, name)(spark, tables), getattr(S, name.upper() + "_SQL"), tables)


def _log(spark, rows):
    return spark.createDataFrame(rows, "topic string, msg_key string, value string, log_partition int, log_offset bigint, log_ts timestamp")


def test_merge_node_properties_overlays_by_key(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    state = spark.createDataFrame([("n1", {"a": "1", "reviewed_by": "x"})], "element_id string, properties map<string,string>")
    log = _log(spark, [
        ("cpg.nodes", "n1", '{"element_id":"n1","event_time":"2026-01-02T00:00:00Z","properties":{"a":"2","b":3}}', 0, 1, t),
        ("cpg.nodes", "n1", '{"element_id":"n1","event_time":"2026-01-01T00:00:00Z","properties":{"a":"old","c":null}}', 0, 2, t),
        ("cpg.nodes", "n2", '{"element_id":"n2","event_time":"junk"}', 0, 3, t),
    ])
    got = {r.element_id: r.properties for r in St.merge_node_properties(state, log).collect()}
    assert got == {"n1": {"a": "2", "reviewed_by": "x", "b": "3", "c": None}, "n2": {}}


def test_prune_lists_ids_missing_from_latest_version(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    nodes = spark.createDataFrame([("old", "r", "f.py")], "element_id string, repo string, file_path string")
    edges = spark.createDataFrame([], "edge_id string, repo string, file_path string")
    env = '"repo":"r","file_path":"f.py"'
    log = _log(spark, [
        ("cpg.nodes", "a", '{' + env + ',"commit_sha":"c1","element_id":"a","event_time":"2026-01-01T00:00:00Z"}', 0, 1, t),
        ("cpg.nodes", "b", '{' + env + ',"commit_sha":"c2","element_id":"b","event_time":"2026-01-02T00:00:00Z"}', 0, 2, t),
    ])
    got = sorted((r.entity, r.id) for r in St.prune_stale_graph(nodes, edges, log).collect())
    assert got == [("node", "a"), ("node", "old")]


def test_counts_of_empty_tables(spark):
    nodes, edges = (spark.createDataFrame([], ddl) for ddl in ("element_id string", "edge_id string"))
    assert [tuple(r) for r in St.graph_counts(nodes, edges, _log(spark, [])).collect()] == [(0, 0)]
