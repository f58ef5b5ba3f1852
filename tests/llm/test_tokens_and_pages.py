"""Tokens, packing, mixing, page text, licences and quality on small made-up rows."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from codeloom.llm.license_texts import LICENSES
from codeloom.llm.licenses import LicenseFinder, find_licenses
from codeloom.llm.mixing import mix_sources, rake
from codeloom.llm.packing import pack_documents
from codeloom.llm.quality import quality_scores
from codeloom.llm.token_counts import count_tokens
from codeloom.llm.token_files import read_token_files, with_checksums, write_token_files

TEXTS = [
    None, "", "  ", "a  b", "a \n b", " lead", "tail ", "It's  'S don't, OK.", "x<|endoftext|>  y", "\x1c a\x1cb", "é ́x 中文", "a  b 　 c", "a\x00b",
    "word. " * 9000, "y" * 30_000, "The END!?",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "q") for i, t in enumerate([*TEXTS, TEXTS[3]])], "doc_id bigint, text string, part string").repartition(3)


def whole_ids(name, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + end, "<u4") for t in [*TEXTS, TEXTS[3]]]


def test_counts_equal_those_of_whole_texts(docs):
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()}
    assert got == {i: (len((t or "").encode()), len(ids)) for i, (t, ids) in enumerate(zip([*TEXTS, TEXTS[3]], whole_ids("byte_bpe_50k.json", [])))}


def test_token_files_give_back_every_id(spark, docs, tmp_path):
    path = f"file://{tmp_path}/ids"
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    rows, before = {r.doc_id: r for r in with_checksums(read_token_files(spark, path)).collect()}, 0
    for i, ids in enumerate(whole_ids("word_bpe_49k.json", [2])):
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (before, len(ids), zlib.crc32(ids.tobytes()))
        before += len(ids)


def test_packed_sequences_hold_every_id_once(docs):
    rows = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).toPandas()
    ids = whole_ids("word_bpe_49k.json", [1])
    for row in rows.itertuples():
        assert row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length].tobytes())
    assert rows.groupby("doc_id").length.sum().to_dict() == {i: len(x) for i, x in enumerate(ids)}
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= 4096
    assert rows.sequence_id.nunique() == -(-sum(map(len, ids)) // 4096)


def test_raked_weights_meet_their_targets(spark):
    cells = spark.createDataFrame([(s, lang, t, 10 + 7 * i + 3 * j + k) for i, s in enumerate("abc") for j, lang in enumerate("xy") for k, t in enumerate("pq")], "source string, lang string, topic string, tokens bigint")
    targets = spark.createDataFrame([("source", "a", 0.5), ("source", "b", 0.3), ("source", "c", 0.2), ("lang", "x", 0.9), ("lang", "y", 0.1)], "dimension string, value string, share double")
    fitted = rake(cells, targets).toPandas()
    total = fitted.weight.sum()
    assert np.allclose(fitted.groupby("source").weight.sum() / total, [0.5, 0.3, 0.2], atol=1e-5)
    assert np.allclose(fitted.groupby("lang").weight.sum() / total, [0.9, 0.1], atol=1e-5)


def test_mixture_of_odd_rows(spark):
    rows = [(i, "some words here" if i % 5 else None, None if i % 7 == 0 else "s", None, 1.0) for i in range(200)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, weight double"))
    assert mixed.count() == 200 and mixed.filter("_taken AND text IS NULL").isEmpty() and mixed.filter("_taken").count() > 80


def test_a_tiny_source_leaves_the_rest_of_the_mixture(spark):
    rows = [(i, "five words in each text", "large", "en") for i in range(4000)] + [(4000, "only three words", "tiny", "en")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string"))
    copies = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum("_copies").alias("n")).collect()}
    assert 3950 < copies["large"] <= 4000 and copies["tiny"] >= 2


PAGE = '<html class="no-sidebar"><head><title>T</title><script>var a="</p>";</script></head><body><nav>Menu</nav><div class="ad">Buy</div>%s<footer>End</footer></body></html>'


def test_licenses_are_found_where_they_are(spark):
    edited = LICENSES["MIT"].replace("free of charge", "free of any charge").replace("merge, ", "")
    rows = [(1, f"Intro İ. {edited} Outro"), (2, "Free software is distributed in the hope of the license"), (3, None), (4, "released under the mit license " * 3)]
    got = [(r.doc_id, r.license, r.start, r.end) for r in find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id", "start").collect()]
    assert got[0] == (1, "MIT", 9, 9 + len(edited) - 1)
    assert got[1:] == [(4, "MIT notice", 31 * k, 31 * k + 30) for k in range(3)]


def test_the_closest_of_similar_licenses_is_found():
    find = LicenseFinder(LICENSES, 0.8)
    for name, text in LICENSES.items():
        assert [x[0] for x in find(f"Made by us. {text} Thanks to all.")] == [name]
    assert find("Licensed under the Other License, Version 2.0") == []
    line = "# SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0 OR MIT) AND CC0-1.0\nimport os"
    assert [(x[0], line[x[2] : x[3]]) for x in find(line)] == [(x, x) for x in ("GPL-2.0-only", "MIT", "CC0-1.0")]


def test_quality_on_held_out_rows(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = quality_scores(docs, labels)
    assert scored.count() == docs.count()
    right = scored.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_without_labels(spark, docs):
    scored = quality_scores(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert scored.filter("predicted = 1").count() == docs.count()
