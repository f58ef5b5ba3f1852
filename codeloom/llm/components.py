"""Connected groups of linked ids: union-find within tasks, then between their roots."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.llm.tables import stored


def roots(pairs: Iterator[tuple[int, int]]) -> dict[int, int]:
    """Union-find: the smallest id of its group for every id that occurs in a pair."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent.setdefault(up, up)
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in links (a, b): the smallest id that links lead to.

    Each task replaces its links by one from every id to the smallest it knows for it. Ids that
    got several such roots link these with each other, and the same is done to the roots. Every
    level leaves fewer ids, since the largest of those linked is never a root.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = roots(pair for batch in batches for pair in zip(*(batch.column(c).to_pylist() for c in "ab")))
        yield pa.record_batch([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], names=["a", "b"])

    links = links.select(F.col("a").cast("bigint"), F.col("b").cast("bigint"))
    stars = stored(links.mapInArrow(contract, "a bigint, b bigint").distinct(), "links")
    rooted = stars.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"), F.collect_set("b").alias("_roots"))
    between = stored(rooted.select(F.col("root").alias("a"), F.explode("_roots").alias("b")).filter("a != b").distinct(), "root-links")
    labels = rooted.select("id", "root")
    if between.isEmpty():
        return labels.withColumnRenamed("root", "component")
    upper = components(between).select(F.col("id").alias("root"), "component")
    return labels.join(upper, "root", "left").select("id", F.coalesce("component", "root").alias("component"))
