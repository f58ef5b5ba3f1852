"""What to look at in a code base: complex functions, copied code and definitions that nothing uses.

Each file is parsed once, in a Spark task, into small rows: positions and hashes. Which function a
branch belongs to, which blocks are copies and which names are used anywhere is found by Spark.
"""

from __future__ import annotations

import ast
import hashlib
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.operators.discovery import not_a_test
from codeloom.operators.imports import current_files
from codeloom.operators.intervals import innermost_spans, outermost_spans
from codeloom.session import cut_lineage

FILE = ["repo_id", "rel_path"]
_FUNCTIONS = (ast.FunctionDef, ast.AsyncFunctionDef)
_BLOCKS = (*_FUNCTIONS, ast.ClassDef, ast.If, ast.For, ast.AsyncFor, ast.While, ast.Try, ast.TryStar, ast.With, ast.AsyncWith, ast.Match)
_BRANCHES = (ast.If, ast.IfExp, ast.For, ast.AsyncFor, ast.While, ast.ExceptHandler)
#: Statements that a block must hold, at any depth, to count as copied.
LEAST_STATEMENTS = 3

_PLACE = "struct<line:int,col:int>"


def rows_of_files(files: DataFrame, parse: Callable[[ast.Module], Iterator[dict]], columns: str) -> DataFrame:
    """What `parse` gives for the syntax tree of each file, with its repo_id and rel_path. Files
    without a text or with one that isn't Python are left out."""
    from pyspark.sql.pandas.types import to_arrow_schema

    ddl = f"repo_id bigint, rel_path string, {columns}"
    schema = to_arrow_schema(files.sparkSession.createDataFrame([], ddl).schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for repo, path, text in zip(*(batch.column(c).to_pylist() for c in ("repo_id", "rel_path", "text"))):
                try:
                    tree = ast.parse(text)
                except Exception:  # any failure of the parser makes the file unreadable, not the job
                    continue
                yield pa.RecordBatch.from_pylist([{"repo_id": repo, "rel_path": path, **row} for row in parse(tree)], schema)

    tasks = files.sparkSession.sparkContext.defaultParallelism
    return files.filter("text IS NOT NULL").select(*FILE, "text").repartition(tasks, *FILE).mapInArrow(rows, ddl)


# ---------------------------------------------------------------- complexity


def _place(node: ast.AST) -> dict:
    return {"line": node.lineno, "col": node.col_offset}


def branches_and_calls(tree: ast.Module) -> Iterator[dict]:
    """Function bodies (with `stop`), and the places of branches and calls."""
    for node in ast.walk(tree):
        if isinstance(node, _FUNCTIONS):
            first = node.body[0]
            start = _place(next(iter(getattr(first, "decorator_list", [])), first))
            yield {"at": start, "stop": {"line": node.end_lineno, "col": node.end_col_offset}, "function": _place(node), "name": node.name}
            yield {"at": start, "branches": 0, "calls": 0}  # so that a function without any has a row
        elif isinstance(node, ast.Call):
            yield {"at": _place(node), "branches": 0, "calls": 1}
        elif isinstance(node, _BRANCHES):
            yield {"at": _place(node), "branches": 1, "calls": 0}
        elif isinstance(node, ast.BoolOp):
            yield {"at": _place(node), "branches": len(node.values) - 1, "calls": 0}
        elif isinstance(node, ast.comprehension):
            yield {"at": _place(node.target), "branches": 1 + len(node.ifs), "calls": 0}
        elif isinstance(node, ast.match_case):
            yield {"at": _place(node.pattern), "branches": 1, "calls": 0}


def function_complexity(checkout_files: DataFrame, repos: DataFrame) -> DataFrame:
    """For each function: its place, name, complexity (one more than the branches in its body) and
    calls. What stands in the body of a nested function counts there only."""
    columns = f"at {_PLACE}, stop {_PLACE}, function {_PLACE}, name string, branches bigint, calls bigint"
    facts = cut_lineage(rows_of_files(current_files(checkout_files, repos), branches_and_calls, columns))
    bodies = facts.filter("stop IS NOT NULL").select(*FILE, F.col("at").alias("start"), "stop", "function", "name")
    found = innermost_spans(bodies, facts.filter("stop IS NULL").select(*FILE, "at", "branches", "calls"), FILE)
    return found.groupBy(*FILE, "span.function", "span.name").agg((F.sum("branches") + 1).alias("complexity"), F.sum("calls").alias("calls")).select(
        *FILE, F.col("function.line").alias("lineno"), F.col("function.col").alias("col_offset"), F.col("name").alias("function_name"), "complexity", "calls")


# ---------------------------------------------------------------- copies


def _value(value: object) -> bytes:
    # Long integers have no decimal text.
    return (hex(value) if type(value) is int else repr(value)).encode()


def block_hashes(tree: ast.Module) -> Iterator[dict]:
    """The blocks of a file with a hash of their syntax without positions. A node's hash is made from
    those of its children, which come later in a walk and are therefore hashed first."""
    hashes: dict[ast.AST, bytes] = {}
    inside: Counter = Counter()
    for node in reversed(list(ast.walk(tree))):
        if node in hashes:  # the parser shares nodes without a position
            continue
        digest = hashlib.blake2b(type(node).__name__.encode(), digest_size=16)
        for name, value in ast.iter_fields(node):
            many = isinstance(value, list)
            digest.update(b"\x00%s%d" % (name.encode(), len(value) if many else -1))
            for part in value if many else [value]:
                digest.update(b"\x01" + (hashes[part] if isinstance(part, ast.AST) else _value(part)))
                if isinstance(part, ast.AST):
                    inside[node] += inside[part] + isinstance(part, ast.stmt)
        hashes[node] = digest.digest()
        if isinstance(node, _BLOCKS) and inside[node] >= LEAST_STATEMENTS:
            yield {"start": _place(node), "stop": {"line": node.end_lineno, "col": node.end_col_offset}, "hash": hashes[node]}


def copied_code(checkout_files: DataFrame, repos: DataFrame) -> DataFrame:
    """Functions, classes and other blocks that another file holds too, apart from those within a
    larger copied block: place, number of files with a copy, and the first of these files."""
    blocks = cut_lineage(rows_of_files(current_files(checkout_files, repos), block_hashes, f"start {_PLACE}, stop {_PLACE}, hash binary"))
    holders = blocks.select("hash", *FILE).distinct().groupBy("hash").agg(F.count(F.lit(1)).alias("files"), F.min(F.struct(*FILE)).alias("first")).filter("files > 1")
    return outermost_spans(blocks.join(holders, "hash"), FILE).select(
        *FILE, F.col("start.line").alias("lineno"), F.col("start.col").alias("col_offset"), F.col("stop.line").alias("end_lineno"), "files",
        F.col("first.repo_id").alias("first_repo_id"), F.col("first.rel_path").alias("first_path"))


# ---------------------------------------------------------------- unused definitions


def _used_names(tree: ast.AST) -> Counter:
    """How often each name is read, follows a dot, is imported or stands as a whole string."""
    names: Counter = Counter()
    for node in ast.walk(tree):
        if isinstance(node, ast.Name) and isinstance(node.ctx, ast.Load):
            names[node.id] += 1
        elif isinstance(node, ast.Attribute):
            names[node.attr] += 1
        elif isinstance(node, (ast.Import, ast.ImportFrom)):
            names.update(alias.name.rpartition(".")[2] for alias in node.names)
        elif isinstance(node, ast.Constant) and isinstance(node.value, str) and (name := unicodedata.normalize("NFKC", node.value)).isidentifier():
            names[name] += 1
    return names


def definitions_and_uses(tree: ast.Module) -> Iterator[dict]:
    """Used names with their number, and functions and classes of the module (with `lineno`) with how
    often they use their own name."""
    yield from ({"name": name, "uses": n} for name, n in _used_names(tree).items())
    for node in tree.body:
        if isinstance(node, (*_FUNCTIONS, ast.ClassDef)):
            yield {"name": node.name, "uses": _used_names(node)[node.name], "lineno": node.lineno}


def unused_definitions(checkout_files: DataFrame, repos: DataFrame) -> DataFrame:
    """Functions and classes of modules, tests aside, whose name occurs nowhere else in their
    repository: repo_id, rel_path, lineno and name."""
    facts = cut_lineage(rows_of_files(current_files(checkout_files, repos), definitions_and_uses, "name string, uses bigint, lineno int"))
    everywhere = facts.filter("lineno IS NULL").groupBy("repo_id", "name").agg(F.sum("uses").alias("all_uses"))
    defined = facts.filter("lineno IS NOT NULL").filter(not_a_test())
    return defined.join(everywhere, ["repo_id", "name"], "left").filter("coalesce(all_uses, 0) = uses").select(*FILE, "lineno", "name")
