import ast
import os
import random

import pytest
from codeloom.operators.intervals import innermost_spans, outermost_spans
from tests.conftest import data_root


def _nested(rng, start, stop, out):
    """Made-up spans within each other."""
    while stop - start > 1 and rng.random() < 0.7:
        a = rng.randrange(start, stop - 1)
        b = rng.randrange(a + 1, stop)
        out.append((a, b))
        _nested(rng, a + 1, b, out)
        start = b
    return out


def test_innermost_and_outermost_spans_equal_brute_force(spark):
    rng = random.Random(5)
    spans = [(f, a, b, k) for f in range(20) for k, (a, b) in enumerate(_nested(rng, 0, 60, []))]
    points = [(f, rng.randrange(60), k) for f in range(21) for k in range(30)]
    frames = spark.createDataFrame(spans, "file int, start int, stop int, id int"), spark.createDataFrame(points, "file int, at int, id int")
    got = sorted((r.file, r.at, r.id, r.span.start, r.span.stop) for r in innermost_spans(*frames, ["file"]).collect())
    around = [(f, at, k, [(b - a, a, b) for g, a, b, _ in spans if f == g and a <= at < b]) for f, at, k in points]
    assert got == sorted((f, at, k, *min(found)[1:]) for f, at, k, found in around if found)
    outer = sorted((r.file, r.start, r.stop) for r in outermost_spans(frames[0], ["file"]).collect())
    assert outer == sorted((f, a, b) for f, a, b, k in spans if not any(f == g and (c, -d, j) != (a, -b, k) and c <= a and b <= d for g, c, d, j in spans))


CODE = {
    "m.py": """import os
@deco(a and b)
class K:
    def f(self, x=g() if y else 0):
        @h(1)
        def inner(z=[i for i in x if i if not i]):
            return z or x or (lambda: call(z and 1))()
        while x: x = x if x else f"{k() if k else 0}"
        else: pass
        match x:
            case 1 | 2: pass
            case _ if p(): pass
        try: q()
        except (A, B): pass
        except C: r()
    async def e(self): return [j async for j in self for k in j]
def empty(): "text"
""",
    "copy.py": "def other():\n    pass\nclass K:\n    '''K'''\n    a = 1\n    b = 0x10\n    if a:\n        c = 2; d = 3; e = 4\n",
    "pkg/copy2.py": "# moved\nclass K:\n    '''K'''\n    a = 1  # one\n    b = 16\n    if a:\n        c = 2\n        d = 3\n        e = 4\nif a:\n    c = 2; d = 3; e = 4\n",
    "near.py": "class K:\n    '''K'''\n    a = 1\n    b = 16\n    if a:\n        c = 2; d = 3; e = 4.0\n",
    "bad.py": "def (", "empty.py": "", "tests/test_a.py": "from pkg.copy2 import K as X\n__all__ = ['empty']\n", "test_b.py": "import tests.test_a\n", "deep.py": "x = " + "+".join(["1"] * 3000),
}


@pytest.fixture(scope="module")
def checkouts(spark):
    made_up = spark.createDataFrame([(k, 1, path, "c", text, None) for k, (path, text) in enumerate([*CODE.items(), ("none.py", None)])],
                                    "blob_id bigint, repo_id bigint, rel_path string, commit_sha string, text string, read_at timestamp")
    given = [spark.read.parquet(os.path.join(data_root(), "odd", f"{name}.parquet")) for name in ("checkout_files", "code_repos")]
    return [(made_up, spark.createDataFrame([(1, "c")], "repo_id bigint, commit_sha string")), given]


def _complexity(function):
    """Branches and calls in a function by going down its tree."""
    branches, calls = 1, 0

    def go(node):
        nonlocal branches, calls
        branches += isinstance(node, (ast.If, ast.IfExp, ast.For, ast.AsyncFor, ast.While, ast.ExceptHandler, ast.match_case, ast.comprehension))
        branches += len(node.values) - 1 if isinstance(node, ast.BoolOp) else len(node.ifs) if isinstance(node, ast.comprehension) else 0
        calls += isinstance(node, ast.Call)
        for name, value in ast.iter_fields(node):
            if not (name == "body" and isinstance(node, (ast.FunctionDef, ast.AsyncFunctionDef))):
                for child in value if isinstance(value, list) else [value]:
                    if isinstance(child, ast.AST):
                        go(child)

    for statement in function.body:
        go(statement)
    return branches, calls
