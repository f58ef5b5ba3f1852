import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from codeloom.operators import store as S
from codeloom.operators import event_log as L
from codeloom.streaming import graph_stream, log_stream

T0 = dt.datetime(2026, 1, 1)


def _segment(folder, name, rows):
    cols = ["topic", "msg_key", "value", "log_partition", "log_offset", "log_ts"]
    table = pa.table({c: [r[i] for r in rows] for i, c in enumerate(cols)},
                     schema=pa.schema([("topic", pa.string()), ("msg_key", pa.string()), ("value", pa.string()),
                                       ("log_partition", pa.int32()), ("log_offset", pa.int64()), ("log_ts", pa.timestamp("us"))]))
    pq.write_table(table, os.path.join(folder, name))


def _meta(path, commit, when, size, offset):
    v = ('{"repo":"r","file_path":"%s","commit_sha":"%s","event_time":"%s","file_size_bytes":%d,"schema_version":1}'
         % (path, commit, when, size))
    return ("source.metadata", path, v, 0, offset, T0 + dt.timedelta(seconds=offset))


def _event(topic, path, day, offset, hours=0, commit="c", repo="r", event_hours=0):
    when = (T0 + dt.timedelta(days=day, hours=event_hours)).strftime("%Y-%m-%dT%H:%M:%SZ")
    sha = "null" if commit is None else f'"{commit}"'
    value = f'{{"repo":"{repo}","file_path":"{path}","commit_sha":{sha},"element_id":"n{offset}","event_time":"{when}"}}'
    return (topic, path, value, 0, offset, T0 + dt.timedelta(days=day, hours=hours))


def _run(stream, sink, root, mode):
    stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", os.path.join(root, "ck")).trigger(availableNow=True).start().awaitTermination()


def test_dedupe_writes_each_record_once(spark, tmp_path):
    sink = log_stream.DedupeSink(spark, str(tmp_path))
    batch = lambda first, last, part: spark.createDataFrame(
        [("cpg.nodes", None, f"{{{k}}}", part, k, T0 + dt.timedelta(days=part)) for k in range(first, last)],
        "topic string, msg_key string, value string, log_partition int, log_offset bigint, log_ts timestamp")
    for number, given in enumerate([batch(0, 60, 1), batch(0, 80, 2), batch(0, 80, 3)]):
        sink(given, number)
    sink(batch(0, 80, 2), 1)  # the retry of a batch
    assert spark.read.parquet(f"{tmp_path}/first").count() == 80
    assert sorted((r.log_offset, r.log_partition) for r in sink.result().collect()) == [(k, 1 if k < 60 else 2) for k in range(80)]
    sink(batch(0, 10, 0), 3)  # earlier copies that come late
    assert sorted((r.log_offset, r.log_partition) for r in sink.result().collect()) == [(k, 0 if k < 10 else 1 if k < 60 else 2) for k in range(80)]


def test_a_batch_adds_to_the_graph_without_writing_it_again(spark, tmp_path):
    def batch(*numbers):  # nodes n<k>, each with an edge from the node before it to the one after it
        env = '"repo":"r","file_path":"f.py","commit_sha":"c","event_time":"2026-01-01T00:00:00Z"'
        rows = [("cpg.nodes", None, f'{{{env},"element_id":"n{k}","kind":"Name","label":"b"}}', 0, k, T0) for k in numbers]
        rows += [("cpg.edges", None, f'{{{env},"edge_id":"e{k}","source_id":"n{k - 1}","target_id":"n{k + 1}","edge_type":"DFG"}}', 1, k, T0) for k in numbers]
        return spark.createDataFrame(rows, "topic string, msg_key string, value string, log_partition int, log_offset bigint, log_ts timestamp")

    sink = graph_stream.GraphStoreSink(spark, str(tmp_path))
    for number, given in enumerate([batch(*range(0, 20)), batch(*range(21, 40)), batch(20), batch(20)]):
        sink(given, number)
    sink(batch(*range(50, 60)), 1)  # a batch that is applied already
    assert spark.read.parquet(f"{tmp_path}/nodes").count() == 41
    assert sorted(r.id for r in sink.graph().filter("entity = 'edge'").collect()) == sorted(f"e{k}" for k in range(1, 39))
    assert sorted((r.edge_id, r.missing) for r in sink.still_pending().collect()) == [("e0", "source"), ("e39", "target")]
