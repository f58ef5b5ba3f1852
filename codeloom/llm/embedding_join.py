"""Near-duplicate embeddings by an exact metric range join.

Cosine similarity of at least s is a distance of at most r = sqrt(2 - 2 s) between unit vectors.
A few vectors serve as pivots, and each vector's home is the cell of its nearest pivot. By the
triangle inequality a vector within r of some home vector of another cell lies close to the
border between the two, so it is replicated there; then every cell finds all links of its home
vectors by itself. Inside a cell, distances to the pivot settle most pairs: vectors whose
distances differ by more than r are apart, those whose distances sum to less than r are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.llm.components import components
from codeloom.llm.tables import read_table, stored

SIMILARITY = 0.95
#: Distinct vectors for each pivot; beyond so many pivots the cells grow instead.
CELL_VECTORS, MOST_PIVOTS = 4096, 1024
#: Vectors on each side of a block, which is what one task compares, and rows compared at once.
BLOCK, ROWS = 8192, 512
#: Far above the rounding of distances, far below any distance that matters; pairs within it are computed.
SLACK = 1e-6


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Squares of very small or large components would leave the range of doubles.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def distinct_vectors(embeddings: DataFrame) -> DataFrame:
    """(id, n, v, size): each usable vector once, with its smallest vec_id and its count."""
    value = F.col("embedding").cast("array<double>")
    usable = (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    good = embeddings.filter(usable & F.col("vec_id").isNotNull()).select("vec_id", value.alias("v"))
    return good.groupBy("v").agg(F.min("vec_id").cast("bigint").alias("id"), F.count(F.lit(1)).alias("n")).withColumn("size", F.size("v"))


def cells(vectors: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Each row of `vectors` in its home cell and in every cell whose border is within `radius`."""
    between = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            square = 2 - 2 * _unit(_matrix(batch.column("v"))) @ pivots.T
            home = square.argmin(axis=1)
            # Distance to the plane halfway between the home pivot and another one.
            with np.errstate(divide="ignore", invalid="ignore"):
                border = (square - square[np.arange(len(home)), home][:, None]) / (2 * between[home])
            inside = ~(border > radius + SLACK)
            inside[np.arange(len(home)), home] = True
            row, cell = np.nonzero(inside)
            taken = batch.take(pa.array(row))
            yield pa.record_batch([*taken.columns, pa.array(cell), pa.array(home[row] == cell)], names=[*taken.schema.names, "cell", "home"])

    return vectors.mapInArrow(assign, "id bigint, n bigint, v array<double>, cell bigint, home boolean")


def joined_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of `labels` that each index reaches over the links (a, b)."""
    while True:
        before = labels.copy()
        np.minimum.at(labels, a, labels[b])
        np.minimum.at(labels, b, labels[a])
        if (before == labels).all():
            return labels


def block_links(home: pd.DataFrame, near: pd.DataFrame, pivot: np.ndarray, similarity: float) -> pd.DataFrame:
    """Rows (a, b, n_links): how many rows each home vector a = b is linked to in `near`, copies
    and itself included, and links (a, b) that connect what is connected."""
    near = near.assign(away=np.linalg.norm(_unit(np.stack(near.v)) - pivot, axis=1)).sort_values("away")
    ids, counts, unit, away = near.id.to_numpy(), near.n.to_numpy(), _unit(np.stack(near.v)), near.away.to_numpy()
    home_ids, home_unit = home.id.to_numpy(), _unit(np.stack(home.v))
    home_away = np.linalg.norm(home_unit - pivot, axis=1)
    order, radius = np.argsort(home_away), math.sqrt(max(0.0, 2 - 2 * similarity))
    before, linked, labels = np.concatenate([[0], np.cumsum(counts)]), np.zeros(len(home), np.int64), np.concatenate([ids, home_ids])
    for start in range(0, len(order), ROWS):
        rows = order[start : start + ROWS]
        sure = np.searchsorted(away, radius - home_away[rows] - SLACK)
        low = max(sure.min(), np.searchsorted(away, home_away[rows[0]] - radius - SLACK))
        high = np.searchsorted(away, home_away[rows[-1]] + radius + SLACK, "right")
        a, b = np.nonzero(home_unit[rows] @ unit[low:high].T >= similarity)
        a, b = a[low + b >= sure[a]], low + b[low + b >= sure[a]]
        linked[rows] = before[sure] + np.bincount(a, counts[b], len(rows)).astype(np.int64)
        # All sure links of the block meet in the vector nearest to the pivot.
        some, most = np.flatnonzero(sure), np.arange(sure.max())
        labels = joined_labels(
            labels, len(ids) + rows[np.concatenate([a, some, np.full(len(most), sure.argmax())])], np.concatenate([b, np.zeros(len(some), int), most])
        )
    every = np.concatenate([ids, home_ids])
    moved = labels != every
    return pd.DataFrame({
        "a": np.concatenate([home_ids, every[moved]]), "b": np.concatenate([home_ids, labels[moved]]),
        "n_links": np.concatenate([linked, np.zeros(moved.sum(), np.int64)]),
    })


def links_of_size(vectors: DataFrame, total: int, similarity: float, cell_vectors: int) -> DataFrame:
    """Links and link counts, as block_links gives them, among `total` vectors of one length."""
    wanted = min(MOST_PIVOTS, math.ceil(total / cell_vectors))
    pivots = _unit(np.array([r.v for r in vectors.orderBy(F.xxhash64("id")).limit(wanted).collect()], np.float64))
    placed = stored(cells(vectors, pivots, math.sqrt(max(0.0, 2 - 2 * similarity))), "cells")
    sizes = placed.groupBy("cell").agg(F.ceil(F.count_if("home") / BLOCK).alias("homes"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = placed.join(F.broadcast(sizes), "cell").withColumn("_at", F.xxhash64("id"))
    across = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    homes = dealt.filter("home").withColumn("i", F.pmod("_at", "homes")).withColumn("j", across("blocks"))
    nears = dealt.filter("homes > 0").withColumn("j", F.pmod("_at", "blocks")).withColumn("i", across("homes")).withColumn("home", F.lit(False))
    columns = ["cell", "i", "j", "home", "id", "n", "v"]

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        home, near = block[block.home], block[~block.home]
        if home.empty or near.empty:
            return pd.DataFrame({"a": [], "b": [], "n_links": []}, dtype="int64")
        return block_links(home, near, pivots[block.cell.iat[0]], similarity)

    return homes.select(columns).unionByName(nears.select(columns)).groupBy("cell", "i", "j").applyInPandas(compare, "a bigint, b bigint, n_links bigint")


def embedding_links(embeddings: DataFrame, similarity: float = SIMILARITY, cell_vectors: int = CELL_VECTORS) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of `embeddings` (vec_id, embedding).

    Vectors are linked at a cosine of at least `similarity`, in double precision. n_links counts
    the other rows linked directly, component_id is the smallest vec_id that links lead to, and
    that row is kept. A vector that is null, empty or zero or has null or non-finite components
    links with nothing, nor do vectors of different lengths. Other columns are ignored. Repeated
    rows count each; rows with a null id have no links and are kept.
    """
    found = stored(distinct_vectors(embeddings), "vectors")
    links = found.sparkSession.createDataFrame([], "a bigint, b bigint, n_links bigint")
    for size, total in found.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect():
        links = links.unionByName(links_of_size(found.filter(F.col("size") == size).select("id", "n", "v"), total, similarity, cell_vectors))
    links = stored(links, "vector-links")
    counts = links.filter("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("n_links").alias("n_links"))
    grouped = found.join(counts, "id").join(components(links.filter("a != b")), "id", "left").select(
        "v", (F.col("n_links") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    rows = embeddings.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("embedding").cast("array<double>")).alias("v"))
    component = F.coalesce("component_id", F.col("vec_id").cast("bigint"))
    return rows.join(grouped, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which vectors are linked at a cosine of 0.95 or more, and the groups they form."""
    return embedding_links(read_table(spark, tables_dir, "embeddings"))
