"""Near-duplicate documents by word shingles: SuperMinHash, banding, exact checks, union-find.

1. Each text gives the digest of its shingle set and a signature cut into bands. Documents of
   equal sets are one from here on.
2. Sets that agree in a band are candidates. In every band group the member with most company
   over all its bands is the hub, and each other member is compared with it on full sets. That
   takes as many comparisons as there are members, and links nearly all that belongs together.
3. What the hubs left apart is compared in blocks: within each family of candidates, every
   member outside the family's largest linked group against all members. A block holds a
   bounded number of sets.
4. Union-find over the links gives the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.llm.components import components, roots
from codeloom.llm.shingles import WordHashes, mix, shingle_set
from codeloom.llm.superminhash import band_hashes, signature
from codeloom.llm.tables import read_table, stored

SHINGLE_WORDS = 5
PERCENT = 80
#: 30 bands of 5 slots miss a pair of similarity 0.8 about 7 times in a million.
SLOTS, BANDS = 150, 30
#: Sets on each side of a block.
BLOCK = 256


def _digest(elements: np.ndarray) -> bytes:
    """128 bits that depend on the set alone."""
    return np.array([elements.sum(), mix(elements).sum()], np.uint64).tobytes() if len(elements) else b""


def shingle_signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, digest (null for an empty set) and bands of each row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in batch.column("text"):
                elements = shingle_set(text.as_py(), words, known)
                sizes.append(len(elements))
                digests.append(_digest(elements) or None)
                bands.append(band_hashes(signature(elements, SLOTS), BANDS).view(np.int64) if len(elements) else None)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "bands"],
            )
            pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sign, "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>")


def shingle_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(id, elements): the full shingle sets of the documents in `ids` (id)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                sets = [shingle_set(text.as_py(), words, known).view(np.int64) for text in rows.column("text")]
                yield pa.record_batch([rows.column("id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "elements"])

    wanted = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").join(ids, "id", "left_semi")
    return wanted.mapInArrow(cut, "id bigint, elements array<bigint>").dropDuplicates(["id"])


def linked_to_hubs(members: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The pairs (a, b) of each band group's hub a with its members b, and those that are similar.

    `members` has rows (band, id) of groups of two or more.
    """
    groups = members.groupBy("band").agg(F.count(F.lit(1)).alias("n"))
    company = members.join(groups, "band").groupBy("id").agg(F.sum("n").alias("company"))
    rated = members.join(company, "id")
    hubs = rated.groupBy("band").agg(F.max_by("id", F.struct("company", -F.col("id"))).alias("a"))
    pairs = stored(members.join(hubs, "band").filter("a != id").select("a", F.col("id").alias("b")).distinct(), "hub-pairs")
    left = sets.select(F.col("id").alias("a"), F.col("elements").alias("_a"))
    right = sets.select(F.col("id").alias("b"), F.col("elements").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    both = pairs.join(right, "b").join(left, "a").select("a", "b", shared.alias("s"), (F.size("_a") + F.size("_b")).alias("n"))
    return pairs, both.filter(100 * F.col("s") >= percent * (F.col("n") - F.col("s"))).select("a", "b")


def similar_rows(one: list[np.ndarray], many: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Index pairs of similar sets, each set of `one` against all sets of `many` at once."""
    sizes = np.array([len(x) for x in many])
    starts, laid = np.concatenate([[0], np.cumsum(sizes)[:-1]]), np.concatenate(many)
    order = np.argsort(laid, kind="stable")
    values, owner = laid[order], np.repeat(np.arange(len(many)), sizes)[order]
    for i, elements in enumerate(one):
        low, high = np.searchsorted(values, elements, "left"), np.searchsorted(values, elements, "right")
        hits = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low) + np.arange((high - low).sum())
        shared = np.bincount(owner[hits], minlength=len(many))
        for j in np.flatnonzero(100 * shared >= percent * (sizes + len(elements) - shared)):
            yield i, int(j)


def linked_in_blocks(families: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join different groups (id, component) of one family (id, component)."""
    placed = families.withColumnRenamed("component", "family").join(groups, "id", "left").withColumn("grp", F.coalesce("component", "id"))
    sizes = placed.groupBy("family", "grp").agg(F.count(F.lit(1)).alias("n"))
    split = sizes.groupBy("family").agg(F.max_by("grp", F.struct("n", "grp")).alias("main"), F.sum("n").alias("total"), F.max("n").alias("most"))
    # Families in one piece have nothing left to compare.
    split = split.filter("most < total").select("family", "main", F.ceil((F.col("total") - F.col("most")) / BLOCK).alias("ones"), F.ceil(F.col("total") / BLOCK).alias("blocks"))
    placed = stored(placed.join(split, "family").select("id", "grp", "family", "main", "ones", "blocks"), "families")
    spread = F.xxhash64("id")
    ones = placed.filter("grp != main").withColumn("i", F.pmod(spread, F.col("ones"))).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    many = placed.withColumn("j", F.pmod(spread, F.col("blocks"))).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("ones") - 1)))
    rows = ones.select("family", "i", "j", "id", "grp", F.lit(True).alias("one")).unionByName(many.select("family", "i", "j", "id", "grp", F.lit(False).alias("one")))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        one, many = block[block.one], block[~block.one]
        found = ()
        if len(one) and len(many):
            a, b, same = one.id.to_numpy(), many.id.to_numpy(), many.grp.to_numpy()
            pairs = similar_rows(list(one.elements), list(many.elements), percent)
            found = [(x, y) for x, y in roots((a[i], b[j]) for i, j in pairs if one.grp.iat[i] != same[j]).items() if x != y]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return rows.join(sets, "id").groupBy("family", "i", "j").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of `docs`.

    Two documents are linked when their sets of `words`-word shingles (A-Z lower-cased) share
    at least `percent` in a hundred of what either has; a text of fewer words is one shingle.
    component_id is the smallest id that links lead to, and its document is kept. Null and
    empty texts have no shingles and stand alone, and so do rows with a null id, which are kept.
    Repeated ids get the same component. Other columns are ignored.
    """
    signed = stored(shingle_signatures(docs, words), "signatures")
    distinct = signed.filter("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"), F.first("bands").alias("bands")
    )
    distinct = stored(distinct, "distinct-sets")
    banded = distinct.select(F.col("first").alias("id"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("band")
    members = stored(banded.join(shared, "band"), "band-members")
    sets = stored(shingle_sets(docs, stored(members.select("id").distinct(), "candidates"), words), "shingle-sets")
    pairs, links = linked_to_hubs(members, sets, percent)
    links = stored(links, "hub-links")
    more = linked_in_blocks(components(pairs), components(links), sets, percent)
    grouped = components(links.unionByName(more))
    copies = distinct.filter("n > 1").select("digest", "first")
    joined = signed.join(copies, "digest", "left").withColumn("id", F.coalesce("first", "doc_id"))
    component = F.coalesce("component", "id")
    return joined.join(grouped, "id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4)
