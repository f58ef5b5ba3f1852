import datetime

from codeloom.operators import event_log as L

DAY = datetime.datetime(2024, 1, 1)


def _checkout(spark, files):
    repos = spark.createDataFrame([(1, "c1"), (2, "c1")], "repo_id bigint, commit_sha string")
    rows = [(i, repo, path, commit, text, DAY + datetime.timedelta(hours=i)) for i, (repo, path, commit, text) in enumerate(files)]
    return spark.createDataFrame(rows, "blob_id bigint, repo_id bigint, rel_path string, commit_sha string, text string, read_at timestamp"), repos


def _version(commit, hour, functions, calls):
    """Made-up records of one version of a file: functions (name, id) of module m, calls between them."""
    when = f'"repo": "r", "file_path": "m.py", "commit_sha": "{commit}", "event_time": "2024-01-01T{hour:02d}:00:00Z"'
    rows = [("source.metadata", f"{{{when}}}")]
    for name, node in functions:
        rows.append(("cpg.nodes", f'{{{when}, "element_id": "{node}", "kind": "FunctionDef", "qualname": "m", "label": "{name}"}}'))
        rows.append(("cpg.nodes", f'{{{when}, "element_id": "in-{node}", "kind": "Call", "qualname": "m.{name}", "label": "x"}}'))
    for a, b in calls:
        rows.append(("cpg.edges", f'{{{when}, "edge_id": "{a}-{b}", "source_id": "in-{a}", "target_id": "{b}", "edge_type": "CALLS"}}'))
    return rows


def test_change_impact_and_files_to_republish(spark):
    rows = _version("c1", 1, [("f", "f1"), ("g", "g1"), ("h", "h1"), ("k", "k1")], [])
    rows += _version("c2", 2, [("f", "f2"), ("g", "g1"), ("h", "h1"), ("k", "k1")], [("g1", "f2"), ("h1", "g1"), ("f2", "k1")])
    log = spark.createDataFrame([(t, "k", v, 0, i, DAY) for i, (t, v) in enumerate([*rows, *rows, ("cpg.nodes", "{")])], "topic string, msg_key string, value string, log_partition int, log_offset bigint, log_ts timestamp")
    assert {tuple(r)[2:] for r in L.change_impact(log).collect()} == {("m.f", 0), ("m.g", 1), ("m.h", 2)}
    nodes = spark.createDataFrame([(x,) for x in ("f2", "in-f2", "g1", "in-g1", "h1", "in-h1", "k1")], "element_id string")
    edges = spark.createDataFrame([("g1-f2",), ("h1-g1",), ("f2-k1",)], "edge_id string")
    docs = spark.createDataFrame([("r", "m.py", "c2")], "repo string, file_path string, commit_sha string")
    assert [tuple(r) for r in L.files_to_republish(log, nodes, edges, docs).collect()] == [("r", "m.py", "c2", 1, 0, True)]
    assert L.files_to_republish(log, nodes.union(spark.createDataFrame([("in-k1",)], "element_id string")), edges, docs).isEmpty()
