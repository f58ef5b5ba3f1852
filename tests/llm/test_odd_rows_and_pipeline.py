"""Operators against plain versions of their methods, odd columns, and the pipeline from end to end.
All texts are made up for the test."""

import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from codeloom.llm.embedding_join import embedding_links
from codeloom.llm.exact_dedup import exact_duplicates
from codeloom.llm.mixing import DIMENSIONS, mix_sources, mixture, rake, word_count


def test_raking_equals_plain_fitting(spark):
    rng = np.random.default_rng(3)
    tokens = rng.integers(1, 5_000, (4, 3, 2))
    cells = spark.createDataFrame([(f"s{i}", f"l{j}", f"t{k}", int(n)) for (i, j, k), n in np.ndenumerate(tokens)], "source string, lang string, topic string, tokens bigint")
    fitted = tokens.astype(float)
    targets = [tokens.sum(axis=tuple({0, 1, 2} - {d})) / tokens.sum() for d in range(3)]
    targets = [tokens.sum() * t**0.9 / (t**0.9).sum() for t in targets]
    for _ in range(200):
        for d, target in enumerate(targets):
            others = tuple({0, 1, 2} - {d})
            fitted = fitted * np.expand_dims(target / fitted.sum(axis=others), others)
    for r in rake(cells).collect():
        place = tuple(int(r[name][1:]) for name in DIMENSIONS)
        assert abs(r.weight - fitted[place]) < 1e-4 * fitted[place]


def test_mixture_keeps_columns_whatever_their_names(spark):
    columns = ["_topic", "_source", "_tokens", "_copies", "rate", "row", "topic", "tokens", "a.b"]
    docs = spark.createDataFrame([(i, "some  words\nhere", "s", "en", *[f"{c}{i}" for c in columns]) for i in range(50)], ["doc_id", "text", "source", "lang", *columns])
    taken = mixture(docs).collect()
    assert taken and all(r[c] == f"{c}{r.doc_id}" for r in taken for c in columns)
    mixed = mix_sources(docs)
    assert {r._tokens for r in mixed.collect()} == {3} and mixed.count() == 50 and "row" in mixed.columns
    assert mixture(docs.limit(0)).count() == 0
    assert [r.n for r in spark.createDataFrame([(None,), (" ",), (" a  b\tc\n",)], "t string").select(word_count("t").alias("n")).collect()] == [0, 0, 3]


def test_vectors_of_any_length(spark):
    vectors = {1: [1e-200, 0.0], 2: [1e200, 1e199], 3: [0.0, 5e-324], 4: [3.0, 0.1]}
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links(spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<double>")).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 3: (0, 3), 4: (2, 1)}


def test_exact_copies_equal_brute_force(spark):
    rng = random.Random(9)
    texts = {i: "".join(rng.choice("aAbÉé ") for _ in range(rng.randrange(4))) if rng.random() < 0.9 else None for i in range(600)}
    groups = {}
    for i, text in texts.items():
        groups.setdefault("".join(c.lower() if c.isascii() else c for c in text or ""), []).append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(20)).collect()}
    assert got == {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with copies, near copies and junk, and labels that tell the junk."""
    rng, folder = random.Random(12), tmp_path_factory.mktemp("tables")
    words = [f"{a}{b}{c}" for a in ("ba", "lo", "mi") for b in ("ra", "to", "ne") for c in ("n", "s", "l")]
    good = [" ".join(rng.choice(words) for _ in range(80)).capitalize() + "." for _ in range(150)]
    junk = ["$$$ ### " * rng.randrange(5, 60) + "!!!" * k for k in range(150)]
    texts = [*good, *junk, *good[:10], *[text.upper() for text in good[:5]], *[text + " More." for text in good[20:30]], None, ""]
    rows = [(i, text, rng.choice(["en", None]), rng.choice("xy"), 0, "c") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, _topic string")
    docs.write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 150), 0) for i in range(300)], "doc_id bigint, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    return str(folder), docs, len(good)


def test_pipeline_stages_and_their_order(spark, tables, monkeypatch):
    folder, docs, good = tables
    kept = {}

    def watched(name, stage):
        def run(spark, given, sf_dir):
            result = stage(spark, given, sf_dir)
            kept[name] = (given.columns, {r.doc_id for r in result.select("doc_id").collect()})
            return result

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage) for stage in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert list(kept) == ["quality", "exact copies", "near copies", "mixture", "packing"] and all(columns == docs.columns for columns, _ in kept.values())
    quality, exact, near, mixed, final = (ids for _, ids in kept.values())
    assert not any(150 <= i < 300 for i in quality) and set(range(150)) <= quality
    assert len([i for i in exact if i < 325]) == good + 10 and not set(range(10)) & exact  # of equal texts the last stays
    assert len([i for i in near if i < 325]) == good
    assert mixed == final == set(packed.doc_id) and len(mixed) > 0.6 * len(near)
    assert (packed.groupby("sequence_id").length.sum() <= 4096).all()
