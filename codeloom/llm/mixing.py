"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells of equal source, language and topic. The cells' token weights are
scaled to the target share of each source, then of each language, then of each topic, over
and over, until all three fit. The fitted weight over the tokens that a cell has says how often each
of its documents is used: below one some are left, above one they are repeated. So the mixture
has about as many tokens as the corpus, however small its rarest source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codeloom.llm.tables import read_table, stored

DIMENSIONS = ("source", "lang", "topic")
#: Default target of a value: its share of tokens to this power, so small ones gain a little.
EVENNESS = 0.9
#: Largest relative distance of any total from its target at which the fit ends.
TOLERANCE = 1e-6


def word_count(text: Column) -> Column:
    """Words between white space, the weight of a document in tokens; null and empty texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def topic_of(text: Column) -> Column:
    """A coarse topic by what a text contains: licence terms, addresses of people, links, or prose."""
    return (
        F.when(F.contains(text, F.lit("icense")), "legal")
        .when(F.contains(text, F.lit("@")), "contact")
        .when(F.contains(text, F.lit("://")), "web")
        .otherwise("prose")
    )


def rake(cells: DataFrame, targets: DataFrame | None = None, evenness: float = EVENNESS, tolerance: float = TOLERANCE) -> DataFrame:
    """Add `weight` to cells (source, lang, topic, tokens): tokens scaled until the totals of
    every source, language and topic have their target shares.

    `targets` has rows (dimension, value, share); values it lacks keep a share by `evenness`.
    Targets that contradict each other can't all be met: the fit ends where a further round
    brings them no closer.
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return cells.withColumn("weight", F.col("tokens").cast("double"))
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for name in DIMENSIONS:
        wanted = cells.groupBy(name).agg(F.pow(F.sum("tokens") / total, F.lit(evenness)).alias("_share"))
        if targets is not None:
            given = targets.filter(F.col("dimension") == name).select(F.col("value").alias(name), F.col("share").alias("_given"))
            wanted = wanted.join(given, name, "left").select(name, F.coalesce("_given", "_share").alias("_share"))
        scale = float(total) / wanted.agg(F.sum("_share")).first()[0]
        fitted = fitted.join(wanted.select(name, (F.col("_share") * scale).alias(f"_{name}")), name)
    error = float("inf")
    while error > tolerance:
        for _ in range(3):
            for name in DIMENSIONS:
                sums = F.sum("weight").over(Window.partitionBy(name))
                fitted = fitted.withColumn("weight", F.when(sums > 0, F.col("weight") * F.col(f"_{name}") / sums).otherwise(0.0))
        fitted, before = stored(fitted, "raked-cells"), error
        gaps = [fitted.groupBy(name).agg((F.sum("weight") / F.first(f"_{name}") - 1).alias("gap"), F.sum("tokens").alias("n")) for name in DIMENSIONS]
        error = max(gap.filter("n > 0").agg(F.max(F.abs("gap"))).first()[0] for gap in gaps)
        if error > 0.9 * before:
            break
    return fitted.select(*cells.columns, "weight")


def _rated(docs: DataFrame, targets: DataFrame | None, seed: int) -> DataFrame:
    """The rows of `docs`, each in the struct `row`, with the columns that mix_sources adds."""
    row = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    keys = [F.coalesce(F.col(f"row.{name}").cast("string"), F.lit("(none)")).alias(name) for name in ("source", "lang")]
    marked = row.select("row", *keys, topic_of(F.coalesce("row.text", F.lit(""))).alias("topic"), word_count(F.col("row.text")).alias("_tokens"))
    cells = stored(marked.groupBy(*DIMENSIONS).agg(F.sum("_tokens").alias("tokens")), "cells")
    rates = stored(rake(cells, targets).select(*DIMENSIONS, F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0).alias("rate")), "rates")
    draw = F.shiftrightunsigned(F.xxhash64(F.col("row.doc_id"), F.lit(seed)), 11) / float(1 << 53)
    copies = F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")
    rated = marked.join(rates, list(DIMENSIONS), "left").withColumn("rate", F.when(F.col("_tokens") > 0, F.col("rate")).otherwise(0.0)).withColumn("_copies", copies.cast("int"))
    return rated.select("row", F.col("topic").alias("_topic"), "_tokens", F.least("rate", F.lit(1.0)).alias("_probability"), (F.col("_copies") > 0).alias("_taken"), "_copies")


def mix_sources(docs: DataFrame, targets: DataFrame | None = None, seed: int = 17) -> DataFrame:
    """All rows and columns of `docs` with _topic, _tokens, _probability, _taken and _copies.

    `_copies` is how often a document is used: the whole part of its cell's rate, and once more
    with the probability of the rest, so the copies have the target shares of tokens.
    `_probability` is that of at least one copy. The draw is a hash of the document's id, the
    same in every run; repeated ids get equal numbers of copies. Null sources and languages count
    as values of their own, and documents without words weigh nothing and are left. Columns of
    `docs` that are named like the added ones give way to them.
    """
    rated = _rated(docs, targets, seed)
    added = rated.columns[1:]
    return rated.select(*[F.col(f"row.`{name}`") for name in docs.columns if name not in added], *added)


def mixture(docs: DataFrame, targets: DataFrame | None = None, seed: int = 17) -> DataFrame:
    """The documents themselves, with all their columns, each as often as mix_sources says."""
    return _rated(docs, targets, seed).select("row", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's cell, its probability to be taken into the mixture, whether it is, and how often."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "text")
    return mix_sources(docs).select(
        "doc_id", "source", "lang", F.col("_topic").alias("topic"), F.col("_tokens").alias("n_tokens"),
        F.col("_probability").alias("probability"), F.col("_taken").alias("taken"), F.col("_copies").alias("copies"),
    )
