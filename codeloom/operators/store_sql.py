"""Reference SQL (DuckDB dialect) for the store merges and the stored-graph questions."""

from codeloom.operators.event_log_sql import _TS, _i, _s

_NEWEST = "ORDER BY event_ts DESC NULLS LAST, log_ts DESC, log_offset DESC, log_partition DESC"

RECORDS_CTE = f"""
ev AS (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM cpg_events),
nrec AS (
  SELECT {_s('element_id')} AS element_id, {_s('kind')} AS kind, {_s('label')} AS label, {_s('file_path')} AS file_path,
    {_s('repo')} AS repo, {_s('commit_sha')} AS commit_sha, {_TS.format(c=_s('event_time'))} AS event_ts,
    log_ts, log_offset, log_partition
  FROM ev WHERE topic = 'cpg.nodes' AND json_type(j) = 'OBJECT' AND json_type(j, '$.element_id') = 'VARCHAR'
),
erec AS (
  SELECT {_s('edge_id')} AS edge_id, {_s('source_id')} AS source_id, {_s('target_id')} AS target_id,
    {_s('edge_type')} AS edge_type, {_s('file_path')} AS file_path, {_s('repo')} AS repo, {_s('commit_sha')} AS commit_sha,
    {_TS.format(c=_s('event_time'))} AS event_ts, log_ts, log_offset, log_partition
  FROM ev WHERE topic = 'cpg.edges' AND json_type(j) = 'OBJECT' AND json_type(j, '$.edge_id') = 'VARCHAR'
    AND json_type(j, '$.source_id') = 'VARCHAR' AND json_type(j, '$.target_id') = 'VARCHAR'
),
ids AS (SELECT element_id FROM cpg_node_state UNION SELECT element_id FROM nrec)"""

UPSERT_GRAPH_NODES_SQL = f"""
WITH {RECORDS_CTE},
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY element_id {_NEWEST}) AS rn FROM nrec) WHERE rn = 1)
SELECT element_id, kind, label, file_path, repo, commit_sha, true AS from_event FROM newest
UNION ALL
SELECT element_id, kind, label, file_path, repo, commit_sha, false FROM cpg_node_state
WHERE element_id NOT IN (SELECT element_id FROM nrec)
"""

UPSERT_GRAPH_EDGES_SQL = f"""
WITH {RECORDS_CTE},
att AS (SELECT * FROM erec WHERE source_id IN (SELECT element_id FROM ids) AND target_id IN (SELECT element_id FROM ids)),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY edge_id {_NEWEST}) AS rn FROM att) WHERE rn = 1)
SELECT edge_id, source_id, target_id, edge_type, file_path, repo, commit_sha, true AS from_event FROM newest
UNION ALL
SELECT edge_id, source_id, target_id, edge_type, file_path, repo, commit_sha, false FROM cpg_edge_state
WHERE edge_id NOT IN (SELECT edge_id FROM att)
"""

ATTACH_EDGES_SQL = f"""
WITH {RECORDS_CTE}
SELECT DISTINCT edge_id, source_id, target_id,
  source_id IN (SELECT element_id FROM ids) AS source_present,
  target_id IN (SELECT element_id FROM ids) AS target_present,
  source_id IN (SELECT element_id FROM ids) AND target_id IN (SELECT element_id FROM ids) AS attached
FROM erec
"""

GRAPH_COUNTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT (SELECT count(*) FROM ids) AS nodes,
  (SELECT count(*) FROM (
     SELECT edge_id FROM cpg_edge_state UNION
     SELECT edge_id FROM erec WHERE source_id IN (SELECT element_id FROM ids) AND target_id IN (SELECT element_id FROM ids))) AS edges
"""

DANGLING_EDGES_SQL = """
SELECT edge_id, edge_type,
  source_id NOT IN (SELECT element_id FROM cpg_node_state) AS missing_source,
  target_id NOT IN (SELECT element_id FROM cpg_node_state) AS missing_target
FROM cpg_edge_state
WHERE source_id NOT IN (SELECT element_id FROM cpg_node_state) OR target_id NOT IN (SELECT element_id FROM cpg_node_state)
"""

DEDUPE_METADATA_DOCS_SQL = """
WITH d AS (
  SELECT m.*, CASE WHEN starts_with(m.file_path, r.root_path || '/') THEN m.file_path[length(r.root_path) + 2:] ELSE m.file_path END AS rel
  FROM file_metadata_docs m LEFT JOIN code_repos r ON r.repo_name = m.repo
),
k AS (SELECT repo, rel, arg_max(doc_id, (updated_at, doc_id)) AS kept, count(*) AS n, list(doc_id) AS alld FROM d GROUP BY 1, 2)
SELECT repo, rel AS file_path, kept AS kept_doc_id, n AS n_docs,
  list_sort(list_filter(alld, lambda x: x <> kept)) AS dropped_doc_ids
FROM k
"""

_COUNTS = ["ast_node_count", "ast_edge_count", "cfg_edge_count", "dfg_edge_count", "call_edge_count",
           "class_count", "function_count", "import_count"]
_COLS = ["commit_sha", "schema_version", "event_time", "file_size_bytes", "line_count", "content_hash", *_COUNTS]

UPSERT_FILE_METRICS_SQL = f"""
WITH ev AS (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM cpg_events),
rec AS (
  SELECT {_s('repo')} AS repo, {_s('file_path')} AS file_path, {_s('commit_sha')} AS commit_sha,
    {_i('schema_version', 'INTEGER')} AS schema_version, {_s('event_time')} AS event_time,
    {_i('file_size_bytes')} AS file_size_bytes, {_i('line_count')} AS line_count, {_s('content_hash')} AS content_hash,
    {", ".join(f"{_i(c)} AS {c}" for c in _COUNTS)},
    {_TS.format(c=_s('event_time'))} AS event_ts, log_ts, log_offset, log_partition
  FROM ev WHERE topic = 'source.metadata' AND json_type(j) = 'OBJECT'
    AND json_type(j, '$.repo') = 'VARCHAR' AND json_type(j, '$.file_path') = 'VARCHAR'
),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo, file_path {_NEWEST}) AS rn FROM rec) WHERE rn = 1),
stored AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo, file_path ORDER BY updated_at DESC, doc_id DESC) AS rn
                 FROM file_metadata_docs) WHERE rn = 1
)
SELECT repo, file_path, {", ".join(_COLS)}, true AS from_event FROM newest
UNION ALL
SELECT repo, file_path, {", ".join(_COLS)}, false FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.repo = s.repo AND n.file_path = s.file_path)
"""

CALL_GRAPH_SQL = """
SELECT e.repo, s.qualname AS caller, e.properties['callee'] AS callee, count(DISTINCT e.edge_id) AS calls,
  count(DISTINCT CASE WHEN t.kind IS NOT NULL AND t.kind <> 'Constant' THEN e.edge_id END) AS resolved
FROM cpg_edge_state e JOIN cpg_node_state s ON s.element_id = e.source_id
LEFT JOIN cpg_node_state t ON t.element_id = e.target_id
WHERE e.edge_type = 'CALLS' AND s.qualname IS NOT NULL
GROUP BY 1, 2, 3
"""

NEIGHBORS_SQL = """
WITH e AS (
  SELECT edge_id, source_id, target_id,
    CASE WHEN edge_type = 'AST_CHILD' THEN 'AST' WHEN edge_type = 'DFG' THEN 'DFG' WHEN starts_with(edge_type, 'CFG_') THEN 'CFG' END AS family
  FROM cpg_edge_state
),
seeds AS (SELECT element_id FROM cpg_node_state WHERE kind IN ('FunctionDef', 'AsyncFunctionDef')),
r AS (
  SELECT source_id AS seed_id, target_id AS neighbor_id, family, 'out' AS direction, edge_id FROM e
  WHERE family IS NOT NULL AND source_id IN (SELECT * FROM seeds) AND target_id IN (SELECT element_id FROM cpg_node_state)
  UNION ALL
  SELECT target_id, source_id, family, 'in', edge_id FROM e
  WHERE family IS NOT NULL AND target_id IN (SELECT * FROM seeds) AND source_id IN (SELECT element_id FROM cpg_node_state)
)
SELECT seed_id, neighbor_id, family, direction, count(DISTINCT edge_id) AS edge_count FROM r GROUP BY 1, 2, 3, 4
"""

CALL_FAN_IN_OUT_SQL = """
WITH c AS (SELECT source_id, target_id FROM cpg_edge_state WHERE edge_type = 'CALLS'),
o AS (SELECT source_id AS id, count(DISTINCT target_id) AS fan_out FROM c GROUP BY 1),
i AS (SELECT target_id AS id, count(DISTINCT source_id) AS fan_in FROM c GROUP BY 1)
SELECT n.element_id, n.kind, n.file_path, coalesce(i.fan_in, 0) AS fan_in, coalesce(o.fan_out, 0) AS fan_out
FROM cpg_node_state n LEFT JOIN o ON o.id = n.element_id LEFT JOIN i ON i.id = n.element_id
WHERE o.id IS NOT NULL OR i.id IS NOT NULL
"""

RECURSIVE_FUNCTIONS_SQL = """
SELECT f.element_id, f.label AS function_name, count(DISTINCT e.edge_id) AS self_calls
FROM cpg_node_state f JOIN cpg_edge_state e ON e.target_id = f.element_id AND e.edge_type = 'CALLS'
JOIN cpg_node_state s ON s.element_id = e.source_id
WHERE f.kind IN ('FunctionDef', 'AsyncFunctionDef') AND f.qualname IS NOT NULL AND s.qualname = f.qualname || '.' || f.label
GROUP BY 1, 2
"""
