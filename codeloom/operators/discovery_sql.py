"""Reference SQL (DuckDB dialect) stating what the discovery operators return."""

_EXCLUDED = "['__pycache__', '.venv', '.git', 'build', 'dist', '.mypy_cache', '.pytest_cache', 'checkpoints', 'evidence', 'logs', 'output', 'screenshots']"

CANDIDATES_CTE = r"""
cand AS (
  SELECT DISTINCT repo_id, regexp_replace(regexp_replace(rel_path, '/{2,}', '/', 'g'), '^\./', '') AS rel_path
  FROM tree_entries WHERE entry_type IN ('file', 'symlink')
),
c AS (
  SELECT repo_id, rel_path, string_split(rel_path, '/') AS parts FROM cand
  WHERE suffix(string_split(rel_path, '/')[-1], '.py')
)"""

EXCLUDE_DIRS_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT repo_id, rel_path FROM c WHERE NOT list_has_any(parts, {_EXCLUDED})
"""

EXCLUDE_TESTS_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT repo_id, rel_path FROM c WHERE NOT list_contains(parts, 'tests') AND NOT starts_with(parts[-1], 'test_')
"""

EXCLUDE_TOP_LEVEL_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT c.repo_id, rel_path FROM c JOIN code_repos r USING (repo_id)
WHERE r.skip_top_level IS NULL OR parts[1] <> r.skip_top_level
"""

EXCLUDE_PATTERNS_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT c.repo_id, rel_path FROM c JOIN code_repos r USING (repo_id)
WHERE NOT coalesce(list_bool_or(list_transform(r.exclude_patterns, lambda p: contains(rel_path, p))), false)
"""

_DISCOVERED = f"""
{CANDIDATES_CTE},
kept AS (
  SELECT c.repo_id, rel_path, parts, r.include_tests FROM c JOIN code_repos r USING (repo_id)
  WHERE NOT list_has_any(parts, {_EXCLUDED})
    AND (r.skip_top_level IS NULL OR parts[1] <> r.skip_top_level)
    AND NOT coalesce(list_bool_or(list_transform(r.exclude_patterns, lambda p: contains(rel_path, p))), false)
)"""

DISCOVER_PYTHON_FILES_SQL = f"""
WITH {_DISCOVERED}
SELECT repo_id, rel_path FROM kept
WHERE include_tests OR (NOT list_contains(parts, 'tests') AND NOT starts_with(parts[-1], 'test_'))
"""

DISCOVER_WITH_TESTS_SQL = f"""
WITH {_DISCOVERED}
SELECT repo_id, rel_path FROM kept
"""

_FILES = f"""
{_DISCOVERED},
files AS (
  SELECT repo_id, rel_path, parts FROM kept
  WHERE include_tests OR (NOT list_contains(parts, 'tests') AND NOT starts_with(parts[-1], 'test_'))
)"""

SORT_PATHS_SQL = f"""
WITH {_FILES}
SELECT repo_id, rel_path, row_number() OVER (PARTITION BY repo_id ORDER BY parts) AS position FROM files
"""

SAMPLE_PATHS_SQL = f"""
WITH {_FILES},
r AS (SELECT repo_id, CAST(row_number() OVER (PARTITION BY repo_id ORDER BY parts) AS INTEGER) AS position, rel_path FROM files)
SELECT * FROM r WHERE position <= 10
"""

MODULE_NAMES_SQL = rf"""
WITH {_FILES}
SELECT repo_id, rel_path, array_to_string(string_split(regexp_replace(rel_path, '\.py$', ''), '/'), '.') AS module_name FROM files
"""

DISCOVERY_SUMMARY_SQL = f"""
WITH {_FILES},
tops AS (SELECT repo_id, parts[1] AS top, count(*) AS n FROM files GROUP BY 1, 2),
m AS (SELECT repo_id, sum(n) AS total, map_from_entries(list((top, n))) AS mp FROM tops GROUP BY 1),
s AS (
  SELECT repo_id, list(rel_path ORDER BY parts) AS paths FROM files GROUP BY 1
)
SELECT r.repo_id, r.root_path AS repo_root, CAST(coalesce(m.total, 0) AS BIGINT) AS total_files,
  coalesce(m.mp, MAP {{}}) AS by_top_level_dir, coalesce(s.paths[1:10], []) AS sample_files
FROM code_repos r LEFT JOIN m USING (repo_id) LEFT JOIN s USING (repo_id)
"""
