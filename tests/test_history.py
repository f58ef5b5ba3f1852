import datetime as dt
import random
from codeloom.operators.event_log import event_ids
from codeloom.operators.history import graph_as_of, graph_history

LOG = "topic string, msg_key string, value string, log_partition int, log_offset bigint, log_ts timestamp"
T0 = dt.datetime(2026, 1, 1)


def _node(element, commit, day, repo="r", path="a/f.py"):
    return f'{{"repo":"{repo}","file_path":"{path}","commit_sha":{commit},"element_id":"{element}","event_time":"2026-01-{day:02d}T00:00:00Z"}}'


def test_history_of_made_up_versions(spark):
    held = {"c1": "ab", "c2": "b", "c3": "", "c4": "ab", "c5": "abc"}
    rows = [("cpg.nodes", _node(e, f'"{c}"', day)) for day, (c, ids) in enumerate(held.items(), 1) for e in ids for _ in range(2)]
    rows += [("parser.errors", _node("", '"c3"', 3)), ("cpg.nodes", _node("z", "null", 2)), ("cpg.nodes", "not json")]
    random.Random(1).shuffle(rows)
    log = spark.createDataFrame([(topic, None, value, 0, i, T0) for i, (topic, value) in enumerate(rows)], LOG)
    versions, history = graph_history(log)
    got = {tuple(r) for r in history.select("id_type", "event_id", "from_commit", "to_commit").collect()}
    assert got == {("node", "a", "c1", "c2"), ("node", "a", "c4", None), ("node", "b", "c1", "c3"), ("node", "b", "c4", None), ("node", "c", "c5", None)}
    assert sorted((r.commit_sha, r.event_id) for r in graph_as_of(versions, history, versions).collect()) == sorted((c, e) for c, ids in held.items() for e in ids)


def test_graph_as_of_any_commit_equals_the_log(spark, sf_dir):
    log = spark.read.parquet(f"{sf_dir}/cpg_events.parquet")
    versions, history = graph_history(log)
    expected = event_ids(log).filter("commit_sha IS NOT NULL AND NOT event_id LIKE '%:%'")
    read = graph_as_of(versions, history, versions).select(expected.columns)
    assert read.count() == expected.count() > 0 and read.exceptAll(expected).isEmpty()
