"""Python files below checkout folders, listed and read by Spark tasks.

Spark's own file sources pass over empty files and names that start with `_` or `.`, such as
`__init__.py`, so folders are listed and files opened through Arrow's file systems. They reach the
storage that executors share: a mounted folder, HDFS or an object store, by path or URI.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.functions import hashing as H
from codeloom.operators.discovery import DEFAULT_EXCLUDED_DIRS, discover_python_files
from codeloom.session import cut_lineage

#: Bytes of files read by one task.
TASK_BYTES = 64_000_000
_BATCH_BYTES = 8_000_000

LISTING = "repo_id bigint, folder string, rel_path string, entry_type string, size_bytes bigint"


def file_system(location: str):
    """Arrow's file system for a path or URI, and the path within it."""
    from pyarrow import fs

    if location.startswith("file:"):
        location = "/" + location[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(location)


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyarrow import fs

    types = {fs.FileType.File: "file", fs.FileType.Directory: "dir"}
    for batch in batches:
        for repo, folder, rel_path in zip(*(column.to_pylist() for column in batch.columns)):
            store, root = file_system(folder)
            inside = f"{rel_path}/" if rel_path else ""
            # A folder that is gone by now holds nothing.
            found = [f for f in store.get_file_info(fs.FileSelector(f"{root.rstrip('/')}/{rel_path}".rstrip("/"), allow_not_found=True)) if f.type in types]
            yield pa.record_batch({
                "repo_id": pa.array([repo] * len(found), pa.int64()), "folder": pa.array([folder] * len(found), pa.string()),
                "rel_path": pa.array([inside + f.base_name for f in found], pa.string()),
                "entry_type": pa.array([types[f.type] for f in found], pa.string()), "size_bytes": pa.array([f.size for f in found], pa.int64()),
            })


def list_source_tree(checkouts: DataFrame, passed_over: list[str] = DEFAULT_EXCLUDED_DIRS) -> DataFrame:
    """All files and folders below each checkout (repo_id, folder), as a directory listing.

    Each round lists the folders that the last one found, spread over all tasks. Folders named in
    `passed_over` are listed themselves but not entered.
    """
    tasks = checkouts.sparkSession.sparkContext.defaultParallelism * 2
    level, levels = checkouts.select(F.col("repo_id").cast("bigint").alias("repo_id"), "folder", F.lit("").alias("rel_path")), []
    while not levels or not level.isEmpty():
        levels.append(cut_lineage(level.repartition(tasks, "repo_id", "rel_path").mapInArrow(_list_folders, LISTING)))
        name = F.substring_index("rel_path", "/", -1)
        level = levels[-1].filter((F.col("entry_type") == "dir") & ~name.isin(passed_over)).select("repo_id", "folder", "rel_path")
    return reduce(DataFrame.unionByName, levels)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("repo_id", pa.int64()), ("rel_path", pa.string()), ("size_bytes", pa.int64()), ("text", pa.string())])
    held, size = [], 0
    for batch in batches:
        for repo, folder, rel_path in zip(*(batch.column(c).to_pylist() for c in ("repo_id", "folder", "rel_path"))):
            store, root = file_system(folder)
            try:
                with store.open_input_stream(f"{root.rstrip('/')}/{rel_path}") as stream:
                    data = stream.read()
            except FileNotFoundError:  # gone since it was listed
                data = None
            held.append({"repo_id": repo, "rel_path": rel_path, "size_bytes": None if data is None else len(data), "text": None if data is None else data.decode("utf-8", "replace")})
            size += len(data or b"")
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def scan_source_tree(checkouts: DataFrame) -> DataFrame:
    """The Python files below each checkout that its settings let through, with their texts.

    `checkouts` has repo_id, folder and the settings include_tests, exclude_patterns and
    skip_top_level. Gives repo_id, rel_path, size_bytes (on storage) and text: read as UTF-8 with
    U+FFFD for bytes that are none, and LF line ends. A file that vanishes meanwhile has nulls.
    """
    listing = list_source_tree(checkouts)
    kept = discover_python_files(listing, checkouts).join(listing.filter("entry_type = 'file'"), ["repo_id", "rel_path"])
    kept = cut_lineage(kept.select("repo_id", "folder", "rel_path", "size_bytes"))
    tasks = max(checkouts.sparkSession.sparkContext.defaultParallelism, math.ceil((kept.agg(F.sum("size_bytes")).first()[0] or 0) / TASK_BYTES))
    read = kept.repartition(tasks, "repo_id", "rel_path").mapInArrow(_read_files, "repo_id bigint, rel_path string, size_bytes bigint, text string")
    return read.withColumn("text", H.unify_line_ends("text"))
