import os

import pytest

from codeloom.operators import event_log as L
from codeloom.operators import event_log_sql as S
from codeloom.plans import event_jobs as J
from tests.compare import assert_same
from tests.conftest import data_root

CASES = [
    ("quarantine_events", S.QUARANTINE_EVENTS_SQL),
    ("decode_node_events", S.DECODE_NODE_EVENTS_SQL),
    ("decode_metadata_events", S.DECODE_METADATA_EVENTS_SQL),
    ("decode_error_events", S.DECODE_ERROR_EVENTS_SQL),
    ("read_metadata_topic", S.READ_METADATA_TOPIC_SQL),
    ("event_profile", S.EVENT_PROFILE_SQL),
    ("top_node_kinds", S.TOP_NODE_KINDS_SQL),
    ("file_event_summary", S.FILE_EVENT_SUMMARY_SQL),
    ("event_ids", S.EVENT_IDS_SQL),
    ("commit_id_diff", S.COMMIT_ID_DIFF_SQL),
    ("latest_metadata_by_key", S.LATEST_METADATA_BY_KEY_SQL),
    ("largest_files", S.LARGEST_FILES_SQL),
    ("repo_metrics_rollup", S.REPO_METRICS_ROLLUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_event_log_query_matches_reference_sql(spark, folder, name, sql):
    tables = os.path.join(data_root(), folder)
    assert_same(getattr(J, name)(spark, tables), sql, tables)


def test_approximate_aggregates_within_bounds(spark, sf_dir):
    import duckdb

    con = duckdb.connect()
    path = os.path.join(sf_dir, "cpg_events.parquet")
    exact = dict(con.execute(f"SELECT topic, count(DISTINCT msg_key) FROM '{path}' GROUP BY 1").fetchall())
    for r in J.approx_distinct_ids(spark, sf_dir).collect():
        assert abs(r.distinct_keys - exact[r.topic]) <= 0.05 * max(exact[r.topic], 1)
    calls = con.execute(
        f"""SELECT json_extract_string(value, '$.properties.callee') c, count(*) n FROM '{path}'
            WHERE topic = 'cpg.edges' AND json_valid(value) AND json_extract_string(value, '$.edge_type') = 'CALLS'
              AND json_type(value, '$.properties.callee') = 'VARCHAR' AND json_type(value, '$.repo') = 'VARCHAR'
              AND json_type(value, '$.file_path') = 'VARCHAR' AND json_type(value, '$.edge_id') = 'VARCHAR'
              AND json_type(value, '$.source_id') = 'VARCHAR' AND json_type(value, '$.target_id') = 'VARCHAR'
            GROUP BY 1"""
    ).fetchall()
    m = sum(n for _, n in calls)
    counts = dict(calls)
    got = {r.callee: r.est_calls for r in J.approx_top_callees(spark, sf_dir).collect()}
    for c, n in counts.items():
        if n > m / 20:
            assert c in got
    for c, est in got.items():
        assert abs(est - counts[c]) <= m / 1000 and counts[c] >= m / 40


def test_verify_edge_ids_flags_only_mismatches(spark, sf_dir):
    rows = J.verify_edge_ids(spark, sf_dir).collect()
    assert rows and sum(r.matches for r in rows) > 0.9 * len(rows)
    assert all(r.matches == (r.edge_id == r.expected_id) for r in rows)


def test_a_filter_on_fields_parses_each_value_once(spark):
    log = spark.createDataFrame([("cpg.nodes", "k", '{"repo": "r", "file_path": "f.py", "element_id": "n"}'), ("cpg.nodes", "k", "{"), ("cpg.nodes", "k", None)],
                                "topic string, msg_key string, value string").selectExpr("*", "0 AS log_partition", "0L AS log_offset", "current_timestamp() AS log_ts")
    records = L.well_formed_records(log)
    assert [r.value for r in records.select("value").collect()] == ['{"repo": "r", "file_path": "f.py", "element_id": "n"}']
    assert L.quarantine_events(log).count() == 2
    assert records._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") == 1
