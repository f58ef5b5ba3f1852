"""Jobs against values worked out by hand or by plain Python."""

import datetime as dt
import json

import numpy as np
import pytest

from codeloom.operators import event_log as L
from codeloom.operators.graph_build import CodeGraph
from codeloom.plans import event_jobs
from codeloom.session import read_table
from codeloom.sources import event_log_io as IO

T0 = dt.datetime(2026, 1, 1)
ENV = {"schema_version": 1, "event_time": "2026-01-01T00:00:00Z", "repo": "r", "commit_sha": "c", "file_path": "é.py"}
NODE = ENV | {"element_id": "n1", "kind": "Name", "label": "x", "properties": {"node_type": "Name", "n": 3}}
EDGE = ENV | {"edge_id": "e1", "source_id": "n1", "target_id": "n2", "edge_type": "DFG", "properties": {"name": "x", "role": None}}


@pytest.fixture(scope="module")
def log(spark):
    values = [("cpg.nodes", "n1", json.dumps(NODE)), ("cpg.edges", "e1", json.dumps(EDGE)), ("cpg.edges", None, json.dumps(EDGE | {"source_id": 7})), ("cpg.nodes", None, "{")]
    return spark.createDataFrame([(*v, 0, i, T0) for i, v in enumerate(values)], "topic string, msg_key string, value string, log_partition int, log_offset bigint, log_ts timestamp")


def test_edges_are_decoded(log):
    assert [tuple(r) for r in L.decode_edge_events(log).collect()] == [(0, 1, 1, "2026-01-01T00:00:00Z", "r", "c", "é.py", "e1", "n1", "n2", "DFG", {"name": "x", "role": None})]


def test_records_for_graph_sinks(log):
    node, = L.node_records(log).collect()
    assert node.event.asDict() == {"element_id": "n1", "kind": "Name", "file_path": "é.py", "repo": "r", "commit_sha": "c", "properties": {"node_type": "Name", "n": "3"}}
    edge, = L.edge_records(log).collect()
    assert edge.event.asDict() == {
        "edge_id": "e1", "source_id": "n1", "target_id": "n2", "edge_type": "DFG", "file_path": "é.py", "repo": "r", "commit_sha": "c", "properties": {"name": "x", "role": None}}


def test_the_log_is_written_as_lines_and_added_to(spark, log, tmp_path):
    for mode, times in (("overwrite", 1), ("append", 2), ("overwrite", 1)):
        IO.write_event_log(L.event_log_lines(log), str(tmp_path / "log"), mode)
        lines = [(r.topic, json.loads(r.line)) for r in IO.read_written_log(spark, str(tmp_path / "log")).collect()]
        expected = [("cpg.edges", {"topic": "cpg.edges", "key": "e1", "value": EDGE}), ("cpg.nodes", {"topic": "cpg.nodes", "key": "n1", "value": NODE})] * times
        assert sorted(lines, key=repr) == sorted(expected, key=repr)
    with pytest.raises(ValueError):
        IO.write_event_log(L.event_log_lines(log), str(tmp_path / "log"), "ignore")


def test_file_size_quantiles(spark, sf_dir):
    sizes = {}
    for r in event_jobs.latest_metadata_by_key(spark, sf_dir).filter("file_size_bytes IS NOT NULL").collect():
        sizes.setdefault(r.repo, []).append(r.file_size_bytes)
    for r in event_jobs.approx_file_size_quantiles(spark, sf_dir).collect():
        own = sizes.pop(r.repo)
        assert (r.n, r.p50, r.p90, r.p99) == (len(own), *np.quantile(own, [0.5, 0.9, 0.99], method="inverted_cdf"))
    assert not sizes


def test_metrics_of_a_small_file(spark):
    files = spark.createDataFrame([(1, "r", "c", "a.py", "x = 1\ny = x\n"), (2, "r", "c", "b.py", "def ("), (3, "r", "c", "c.py", None)], "file_id bigint, repo string, commit_sha string, file_path string, text string")
    metrics = {r.file_id: r.asDict() for r in CodeGraph(files).graph_metrics().collect()}
    # Module, 2 x (Assign, value, target); each below its parent. One statement follows the other. Two
    # definitions and one use of x.
    assert metrics == {1: metrics[1]} and {k: v for k, v in metrics[1].items() if k.endswith("_count")} == {
        "ast_node_count": 7, "ast_edge_count": 6, "cfg_edge_count": 1, "dfg_edge_count": 3, "call_edge_count": 0}


def test_long_fingerprints_are_told_from_short_ones(spark):
    files = spark.createDataFrame([(1, "r", "c", "a.py", "x = [" + "1, " * 500 + "]\n")], "file_id bigint, repo string, commit_sha string, file_path string, text string")
    kinds = {r.kind: r.properties for r in CodeGraph(files).node_events().collect()}
    assert kinds["Name"]["fingerprint"].startswith("Name(") and "fingerprint" not in kinds["List"] and len(kinds["List"]["fingerprint_sha1"]) == 40
