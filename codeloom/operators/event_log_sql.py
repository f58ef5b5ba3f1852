"""Reference SQL (DuckDB dialect) stating what the event-log operators return.

Each constant is a complete query over the tables registered as views under their names;
the test suite compares the Spark operators with them.
"""

_TS = r"""CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|\+00:00)?')
     THEN try_cast(regexp_replace({c}, '^(\d{{4}}-\d{{2}}-\d{{2}})[T ](\d{{2}}:\d{{2}}:\d{{2}})(\.\d{{1,6}})?\d*(Z|\+00:00)?$', '\1 \2\3') AS TIMESTAMP) END"""


def _s(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN json_extract_string(j, '$.{field}') END"


def _i(field: str, typ: str = "BIGINT") -> str:
    return f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.{field}') AS {typ}) END"


_OK = "coalesce(json_type(j, '$.{f}'), '') = 'VARCHAR'"

WELL_FORMED_CTE = f"""
ev AS (
  SELECT topic, msg_key, value, log_partition, log_offset, log_ts,
         CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM cpg_events
),
wf AS (
  SELECT *,
    {_s('repo')} AS repo, {_s('file_path')} AS file_path, {_s('commit_sha')} AS commit_sha,
    {_s('event_time')} AS event_time, {_i('schema_version', 'INTEGER')} AS schema_version,
    {_s('element_id')} AS element_id, {_s('edge_id')} AS edge_id, {_s('source_id')} AS source_id,
    {_s('target_id')} AS target_id, {_s('edge_type')} AS edge_type, {_s('kind')} AS kind,
    {_TS.format(c=_s('event_time'))} AS event_ts
  FROM ev
  WHERE topic IN ('cpg.nodes', 'cpg.edges', 'source.metadata', 'parser.errors')
    AND json_type(j) = 'OBJECT'
    AND {_OK.format(f='repo')} AND {_OK.format(f='file_path')}
    AND (topic <> 'cpg.nodes' OR {_OK.format(f='element_id')})
    AND (topic <> 'cpg.edges' OR ({_OK.format(f='edge_id')} AND {_OK.format(f='source_id')} AND {_OK.format(f='target_id')}))
)"""

QUARANTINE_EVENTS_SQL = f"""
WITH ev AS (
  SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM cpg_events
)
SELECT log_partition, log_offset, topic, msg_key, value,
  CASE WHEN topic IS NULL OR topic NOT IN ('cpg.nodes', 'cpg.edges', 'source.metadata', 'parser.errors') THEN 'unknown_topic'
       WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json_object'
       ELSE 'missing_field' END AS reason
FROM ev
WHERE NOT (
  topic IN ('cpg.nodes', 'cpg.edges', 'source.metadata', 'parser.errors')
  AND j IS NOT NULL AND json_type(j) = 'OBJECT'
  AND {_OK.format(f='repo')} AND {_OK.format(f='file_path')}
  AND (topic <> 'cpg.nodes' OR {_OK.format(f='element_id')})
  AND (topic <> 'cpg.edges' OR ({_OK.format(f='edge_id')} AND {_OK.format(f='source_id')} AND {_OK.format(f='target_id')}))
)
"""

DECODE_NODE_EVENTS_SQL = f"""
WITH {WELL_FORMED_CTE}
SELECT log_partition, log_offset, schema_version, event_time, repo, commit_sha, file_path,
  element_id, kind, {_s('qualname')} AS qualname, {_s('label')} AS label,
  {_i('span.lineno', 'INTEGER')} AS lineno, {_i('span.col_offset', 'INTEGER')} AS col_offset,
  {_i('span.end_lineno', 'INTEGER')} AS end_lineno, {_i('span.end_col_offset', 'INTEGER')} AS end_col_offset
FROM wf WHERE topic = 'cpg.nodes'
"""

_COUNTS = ["ast_node_count", "ast_edge_count", "cfg_edge_count", "dfg_edge_count", "call_edge_count",
           "class_count", "function_count", "import_count"]

_METADATA_FIELDS = ", ".join(
    [f"{_i('file_size_bytes')} AS file_size_bytes", f"{_i('line_count')} AS line_count",
     f"{_s('content_hash')} AS content_hash"] + [f"{_i(c)} AS {c}" for c in _COUNTS]
)

DECODE_METADATA_EVENTS_SQL = f"""
WITH {WELL_FORMED_CTE}
SELECT log_partition, log_offset, schema_version, event_time, repo, commit_sha, file_path, {_METADATA_FIELDS}
FROM wf WHERE topic = 'source.metadata'
"""

DECODE_ERROR_EVENTS_SQL = f"""
WITH {WELL_FORMED_CTE}
SELECT log_partition, log_offset, schema_version, event_time, repo, commit_sha, file_path,
  {_s('error_type')} AS error_type, {_s('message')} AS message,
  {_i('properties.lineno', 'INTEGER')} AS lineno, {_i('properties.offset', 'INTEGER')} AS "offset"
FROM wf WHERE topic = 'parser.errors'
"""

READ_METADATA_TOPIC_SQL = """
SELECT topic, msg_key, value, log_partition, log_offset FROM cpg_events WHERE topic = 'source.metadata'
"""

EVENT_PROFILE_SQL = f"""
WITH {WELL_FORMED_CTE}
SELECT topic, CASE WHEN topic = 'cpg.edges' THEN edge_type END AS edge_type,
  count(*) AS events, count(DISTINCT (repo, file_path)) AS files
FROM wf GROUP BY 1, 2
"""

TOP_NODE_KINDS_SQL = f"""
WITH {WELL_FORMED_CTE},
c AS (SELECT kind, count(*) AS events FROM wf WHERE topic = 'cpg.nodes' GROUP BY kind)
SELECT CAST(row_number() OVER (ORDER BY events DESC, kind ASC NULLS LAST) AS INTEGER) AS rank, kind, events
FROM c ORDER BY rank LIMIT 20
"""

FILE_EVENT_SUMMARY_SQL = f"""
WITH {WELL_FORMED_CTE}
SELECT repo, file_path, commit_sha,
  count(*) FILTER (WHERE topic = 'cpg.nodes') AS node_events,
  count(*) FILTER (WHERE topic = 'cpg.edges') AS edge_events,
  bool_or(topic = 'source.metadata') AS has_metadata,
  bool_or(topic = 'parser.errors') AS has_error
FROM wf GROUP BY 1, 2, 3
"""

_EVENT_ID = """CASE topic WHEN 'cpg.nodes' THEN element_id WHEN 'cpg.edges' THEN edge_id
  WHEN 'source.metadata' THEN 'metadata:' || file_path ELSE 'error:' || file_path END"""

EVENT_IDS_SQL = f"""
WITH {WELL_FORMED_CTE}
SELECT DISTINCT repo, file_path, commit_sha, {_EVENT_ID} AS event_id FROM wf
"""

COMMIT_ID_DIFF_SQL = f"""
WITH {WELL_FORMED_CTE},
ids AS (SELECT DISTINCT repo, file_path, commit_sha, {_EVENT_ID} AS event_id FROM wf),
v AS (SELECT repo, file_path, commit_sha, min(event_ts) AS vt FROM wf GROUP BY 1, 2, 3),
r AS (
  SELECT *, row_number() OVER (PARTITION BY repo, file_path ORDER BY vt ASC NULLS FIRST, commit_sha ASC) AS rn_first,
            row_number() OVER (PARTITION BY repo, file_path ORDER BY vt DESC NULLS LAST, commit_sha DESC) AS rn_last,
            count(*) OVER (PARTITION BY repo, file_path) AS n
  FROM v
),
ends AS (
  SELECT a.repo, a.file_path, a.commit_sha AS before_commit, b.commit_sha AS after_commit
  FROM r a JOIN r b ON a.repo = b.repo AND a.file_path = b.file_path
  WHERE a.rn_first = 1 AND b.rn_last = 1 AND a.n >= 2
),
bi AS (SELECT e.*, i.event_id FROM ends e JOIN ids i ON i.repo = e.repo AND i.file_path = e.file_path AND i.commit_sha IS NOT DISTINCT FROM e.before_commit),
ai AS (SELECT e.*, i.event_id FROM ends e JOIN ids i ON i.repo = e.repo AND i.file_path = e.file_path AND i.commit_sha IS NOT DISTINCT FROM e.after_commit)
SELECT e.repo, e.file_path, e.before_commit, e.after_commit,
  (SELECT count(*) FROM bi WHERE bi.repo = e.repo AND bi.file_path = e.file_path) AS before_events,
  (SELECT count(*) FROM ai WHERE ai.repo = e.repo AND ai.file_path = e.file_path) AS after_events,
  (SELECT count(*) FROM ai WHERE ai.repo = e.repo AND ai.file_path = e.file_path
     AND ai.event_id NOT IN (SELECT event_id FROM bi WHERE bi.repo = e.repo AND bi.file_path = e.file_path)) AS added_events,
  (SELECT count(*) FROM bi WHERE bi.repo = e.repo AND bi.file_path = e.file_path
     AND bi.event_id NOT IN (SELECT event_id FROM ai WHERE ai.repo = e.repo AND ai.file_path = e.file_path)) AS removed_events,
  (SELECT count(*) FROM ai WHERE ai.repo = e.repo AND ai.file_path = e.file_path
     AND ai.event_id IN (SELECT event_id FROM bi WHERE bi.repo = e.repo AND bi.file_path = e.file_path)) AS stable_event_ids
FROM ends e
"""

LATEST_METADATA_CTE = f"""
{WELL_FORMED_CTE},
md AS (
  SELECT repo, file_path, commit_sha, schema_version, event_time, {_METADATA_FIELDS}, log_partition, log_offset,
    row_number() OVER (PARTITION BY repo, file_path
                       ORDER BY event_ts DESC NULLS LAST, log_ts DESC, log_offset DESC, log_partition DESC) AS rn
  FROM wf WHERE topic = 'source.metadata'
),
latest AS (SELECT * EXCLUDE (rn) FROM md WHERE rn = 1)"""

LATEST_METADATA_BY_KEY_SQL = f"""
WITH {LATEST_METADATA_CTE}
SELECT * FROM latest
"""

LARGEST_FILES_SQL = f"""
WITH {LATEST_METADATA_CTE},
r AS (SELECT repo, CAST(row_number() OVER (PARTITION BY repo ORDER BY ast_node_count DESC, file_path ASC) AS INTEGER) AS rank,
        file_path, ast_node_count, line_count FROM latest WHERE ast_node_count IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""

REPO_METRICS_ROLLUP_SQL = f"""
WITH {LATEST_METADATA_CTE},
t AS (SELECT *, CASE WHEN file_path LIKE '/%' THEN '' ELSE split_part(file_path, '/', 1) END AS top_dir FROM latest)
SELECT CASE grouping(repo, top_dir) WHEN 0 THEN 'dir' WHEN 1 THEN 'repo' ELSE 'all' END AS level,
  repo, top_dir, count(*) AS files, coalesce(sum(line_count), 0) AS lines,
  coalesce(sum(ast_node_count), 0) AS nodes, coalesce(sum(function_count), 0) AS functions
FROM t GROUP BY ROLLUP (repo, top_dir)
"""
