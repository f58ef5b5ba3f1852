from codeloom.sources.source_tree import scan_source_tree


def test_files_of_a_folder_tree(spark, tmp_path):
    files = {
        "1/__init__.py": b"", "1/pkg/_private/.hidden.py": b"x = 1\r\ny = 2\rz\n", "1/pkg/b\xc3\xa9.py".encode("latin-1").decode(): b"caf\xe9 \xff\xfe\n",
        "1/pkg/mod.pyc": b"no", "1/build/gen.py": b"no", "1/pkg/tests/test_a.py": b"no", "1/legacy/old.py": b"no", "1/pkg/x_gen.py": b"no", "1/dir.py/inner.py": b"d",
        "2/tests/test_b.py": b"\xef\xbb\xbfpass\n", "2/a/b/c/d/e/deep.py": b"deep\x00\n",
    }
    for name, data in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    checkouts = spark.createDataFrame(
        [(1, f"file://{tmp_path}/1", False, ["_gen"], "legacy"), (2, f"{tmp_path}/2/", True, [], None), (3, f"{tmp_path}/none", True, [], None)],
        "repo_id bigint, folder string, include_tests boolean, exclude_patterns array<string>, skip_top_level string")
    got = {(r.repo_id, r.rel_path): (r.size_bytes, r.text) for r in scan_source_tree(checkouts).collect()}
    assert got == {
        (1, "__init__.py"): (0, ""), (1, "pkg/_private/.hidden.py"): (15, "x = 1\ny = 2\nz\n"), (1, "pkg/bé.py"): (8, "caf� ��\n"),
        (1, "dir.py/inner.py"): (1, "d"), (2, "tests/test_b.py"): (8, "﻿pass\n"), (2, "a/b/c/d/e/deep.py"): (6, "deep\x00\n"),
    }
