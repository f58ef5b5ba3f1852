import ast
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from codeloom.operators.graph_build import CodeGraph, read_sources
from codeloom.plans import source_jobs as J

TEMPLATE = "import os\n\ndef f_7(a):\n    b = a + 3\n    print(b)\n    return b\n\nf_7(7)\n"


def _graph(spark, rows):
    df = spark.createDataFrame(rows, "file_id bigint, repo string, commit_sha string, file_path string, text string")
    return CodeGraph(df)


def test_template_counts(spark):
    g = _graph(spark, [(1, "r", "c", "pkg2/m7.py", TEMPLATE)])
    assert g.node_events().count() == 20
    by_type = {r.edge_type: r["count"] for r in g.edge_events().groupBy("edge_type").count().collect()}
    assert by_type == {"AST_CHILD": 18, "CFG_NEXT": 4, "DFG": 4, "CALLS": 2}
    ids = g.node_events().select("element_id").union(g.edge_events().select("edge_id")).distinct().count()
    assert ids == 46
    d = g.declaration_counts().first()
    assert (d.class_count, d.function_count, d.import_count) == (0, 1, 1)
    calls = {r.callee: r.target_id for r in g.call_edges().join(
        g.external_symbols().select(F.col("element_id").alias("target_id"), F.lit(True).alias("ph")), "target_id", "left"
    ).select("properties", "target_id", "ph").withColumn("callee", F.col("properties")["callee"]).collect()}
    assert set(calls) == {"f_7", "print"}


def test_resolution_rules(spark):
    src = (
        "x = 1\n"
        "def f(x):\n"
        "    return x\n"
        "def g():\n"
        "    return x\n"
        "class C:\n"
        "    def m(self):\n"
        "        self.m()\n"
        "y = z\n"
        "x += x\n"
    )
    g = _graph(spark, [(1, "r", "c", "m.py", src)])
    uses = g.def_use_edges().select(F.col("properties")["name"].alias("n")).collect()
    # The callee expression of a call is not visited, so `self` in `self.m()` is no read.
    assert sorted(r.n for r in uses) == ["x", "x", "x"]
    calls = g.call_edges().select(F.col("properties")["callee"].alias("c")).collect()
    assert {r.c for r in calls} == {"self.m"}
    assert g.external_symbols().count() == 0


def test_errors_and_missing_files(spark):
    g = _graph(spark, [(1, "r", "c", "bad.py", "def f(:\n"), (2, "r", "c", "gone.py", None),
                       (3, "r", "c", "bom.py", "\ufeffx = 1\n"), (4, "r", "c", "nul.py", "x = 1\x00\n")])
    errs = {r.file_id: r.error_type for r in g.parse_errors().collect()}
    assert errs == {1: "SyntaxError", 2: "FileNotFoundError", 3: "SyntaxError", 4: "SyntaxError"}
    assert g.node_events().count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(i, "r", "c", f"p/m{i}.py", TEMPLATE.replace("7", str(i))) for i in range(12)]
    a = _graph(spark, rows).edge_events().select("edge_id").collect()
    df = spark.createDataFrame(rows, "file_id bigint, repo string, commit_sha string, file_path string, text string").repartition(5)
    b = CodeGraph(df).edge_events().select("edge_id").collect()
    assert sorted(r.edge_id for r in a) == sorted(r.edge_id for r in b)


def test_edges_of_one_kind_need_no_stored_facts(spark, sf_dir, monkeypatch):
    from codeloom.operators import graph_build

    whole = J.code_graph(spark, sf_dir)
    expected = {name: getattr(whole, name)().select("file_id", "seq", "target_id").collect() for name in ("cfg_edges", "definition_edges", "bindings")}

    def refuse(rows):
        raise AssertionError("facts that are read once were stored")

    monkeypatch.setattr(graph_build, "cut_lineage", refuse)
    for name, rows in expected.items():
        assert rows and sorted(getattr(J, name)(spark, sf_dir).select("file_id", "seq", "target_id").collect()) == sorted(rows)


def _python_reading(tables_dir):
    repos = {r["repo_name"]: r["root_path"] for r in pq.read_table(os.path.join(tables_dir, "code_repos.parquet")).to_pylist()}
    out = []
    for r in pq.read_table(os.path.join(tables_dir, "source_files.parquet")).to_pylist():
        path = r["file_path"]
        root = repos.get(r["repo"])
        if root and path.startswith(root + "/"):
            path = path[len(root) + 1:]
        text = None if r["text"] is None else r["text"].replace("\r\n", "\n").replace("\r", "\n")
        out.append((r["file_id"], path, text))
    return out


def _call_places(tree):
    """Starts of all calls except inside a callee expression or a parameter annotation."""
    hidden = set()
    for node in ast.walk(tree):
        for part in (getattr(node, "func", None), node.annotation if isinstance(node, ast.arg) else None):
            if part is not None:
                hidden.update(id(n) for n in ast.walk(part))
    return [(n.lineno, n.col_offset) for n in ast.walk(tree) if isinstance(n, ast.Call) and id(n) not in hidden]


def test_call_names(spark):
    text = "a.b().c()\nx[0].f()\nx[0]()\na[f()] += 1\ndef g[T: h()](p: k() = m()): pass\nprint(len(s))\n"
    got = sorted((r.lineno, r.col_offset, r.callee) for r in _graph(spark, [(1, "r", "c", "m.py", text)]).call_sites().collect())
    assert got == [(1, 0, "a.b.c"), (2, 0, "f"), (3, 0, "external.call"), (4, 2, "f"), (5, 9, "h"), (5, 23, "m"), (6, 0, "print"), (6, 6, "len")]


def test_deep_nesting_neither_fails_nor_takes_long(spark):
    rows = [(k, "r", "c", f"m{k}.py", "a = " + " + ".join(f"x{i}" for i in range(n))) for k, n in ((1, 3000), (2, 60_000))]
    graph = _graph(spark, [*rows, (3, "r", "c", "ok.py", TEMPLATE)])
    assert {r.file_id: r.error_type for r in graph.parse_errors().collect()} == {2: "RecursionError"}
    assert {r.file_id: r.n for r in graph.node_events().groupBy("file_id").agg(F.count("*").alias("n")).collect()} == {1: 6003, 3: 20}  # module, assignment, 3,001 names, 2,999 sums and their shared operator


def test_declarations_errors_and_call_sites_match_python_ast(spark, sf_dir):
    expected_decl, expected_err, expected_calls = {}, {}, []
    for fid, path, text in _python_reading(sf_dir):
        if text is None:
            expected_err[fid] = "FileNotFoundError"
            continue
        try:
            tree = ast.parse(text)
        except (SyntaxError, ValueError) as exc:
            expected_err[fid] = type(exc).__name__
            continue
        kinds = [type(n).__name__ for n in ast.walk(tree)]
        expected_decl[fid] = (kinds.count("ClassDef"), kinds.count("FunctionDef") + kinds.count("AsyncFunctionDef"),
                              kinds.count("Import") + kinds.count("ImportFrom"))
        expected_calls += [(fid, *place) for place in _call_places(tree)]
    decl = {r.file_id: (r.class_count, r.function_count, r.import_count) for r in J.declaration_counts(spark, sf_dir).collect()}
    errs = {r.file_id: r.error_type for r in J.parse_errors(spark, sf_dir).collect()}
    calls = [(r.file_id, r.lineno, r.col_offset) for r in J.call_sites(spark, sf_dir).collect()]
    assert decl == expected_decl
    assert errs == expected_err
    assert sorted(calls) == sorted(expected_calls)


def test_text_metrics_match_python(spark, sf_dir):
    import hashlib

    def norm(t):
        return "\n".join(line.rstrip() for line in t.strip().splitlines())

    exp = {}
    for fid, path, text in _python_reading(sf_dir):
        if text is None:
            continue
        h = hashlib.sha1(path.encode() + b"\0" + norm(text).encode() + b"\0").hexdigest()
        exp[fid] = (path, len(text.encode()), len(text.splitlines()) or 1, h)
    got = {r.file_id: (r.file_path, r.file_size_bytes, r.line_count, r.content_hash) for r in J.text_metrics(spark, sf_dir).collect()}
    assert got == exp


def test_duplicate_and_near_duplicate_sources_by_brute_force(spark):
    import hashlib
    import itertools

    # Made-up module texts: two exact copies at two paths, one light edit, one unrelated file.
    base = "\n".join(f"line_{i} = {i}" for i in range(30))
    edited = base.replace("line_3 = 3", "line_3 = 33")
    rows = [(1, "r1", "c", "a.py", base), (2, "r2", "c", "b.py", base + "\n\n"), (3, "r1", "c", "c.py", edited),
            (4, "r1", "c", "d.py", "\n".join(f"other_{i}()" for i in range(30))), (5, "r1", "c2", "a.py", base), (6, "r1", "c", "e.py", None)]
    df = spark.createDataFrame(rows, "file_id bigint, repo string, commit_sha string, file_path string, text string")
    from codeloom.operators import text as T

    dups = T.duplicate_sources(df).collect()
    assert len(dups) == 1 and dups[0].n_locations == 2 and dups[0].locations == ["r1:a.py", "r2:b.py"]
    assert dups[0].text_sha1 == hashlib.sha1(base.encode()).hexdigest()
    sets = {fid: {ln.strip() for ln in t.splitlines() if ln.strip()} for fid, _, _, _, t in rows if t}
    exp = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.9:
            exp[(a, b)] = j
    got = {(r.file_a, r.file_b): r.similarity for r in T.near_duplicate_files(df).collect()}
    assert got.keys() == exp.keys() and all(abs(got[k] - exp[k]) < 1e-12 for k in exp)


def test_read_sources_keeps_odd_characters(spark, sf_dir):
    from codeloom.session import read_table

    rows = read_sources(read_table(spark, sf_dir, "source_files"), read_table(spark, sf_dir, "code_repos")).collect()
    assert all(("\r" not in r.text) for r in rows if r.text is not None)
    assert all((r.status == "missing") == (r.text is None) for r in rows)


def test_replay_of_identical_and_edited_text(spark):
    from codeloom.operators.replay import replay_snapshot_diff

    edited = TEMPLATE + "f_7('v2')\n"
    pairs = spark.createDataFrame(
        [(1, "r", "pkg2/m7.py", None, TEMPLATE, TEMPLATE), (2, "r", "pkg2/m7.py", None, TEMPLATE, edited),
         (3, "r", "new.py", None, None, TEMPLATE), (4, "r", "bad.py", None, "def f(:\n", TEMPLATE)],
        "pair_id bigint, repo string, file_path string, before_path string, before_text string, after_text string",
    )
    repos = spark.createDataFrame([], "repo_name string, root_path string")
    got = {r.pair_id: r for r in replay_snapshot_diff(pairs, repos).collect()}
    assert (got[1].added_events, got[1].removed_events, got[1].stable_event_ids) == (0, 0, 47)
    assert (got[2].before_events, got[2].after_events) == (47, 55)
    assert (got[2].added_events, got[2].removed_events, got[2].stable_event_ids) == (12, 4, 43)
    assert got[3].added_events == 47 and got[3].notes == ["before: no previous version"]
    assert got[4].notes == ["before failed to parse: SyntaxError"]
