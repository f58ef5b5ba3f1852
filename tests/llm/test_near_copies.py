"""Near duplicates, embeddings and exact copies against brute force on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest

from codeloom.llm.components import components
from codeloom.llm.embedding_join import embedding_links
from codeloom.llm.exact_dedup import exact_duplicates, without_copies
from codeloom.llm.near_dedup import near_duplicates
from codeloom.llm.shingles import WordHashes, shingle_set
from codeloom.llm.superminhash import signature


def smallest_reachable(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if a != b and group[b] < group[a] and linked(a, b):
                    group[a], changed = group[b], True
    return group


def shingles(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} if words else set()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    rows = {1: None, 2: "", 3: " \n", 4: "one two", 5: "ONE two", 6: "x" * 50_000}
    for base in range(6):
        text = rng.choices(words, k=rng.choice([12, 60, 300]))
        for copy in range(9):  # made-up near copies with a few words changed
            edited = list(text)
            for _ in range(copy * len(text) // 80):
                edited[rng.randrange(len(text))] = rng.choice(words)
            rows[100 - 10 * base + copy] = " ".join(edited)
    return rows


def test_near_duplicates_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "n", None) for i, t in texts.items()], "doc_id bigint, text string, component_id string, id int")
    sets = {i: shingles(t, 5) for i, t in texts.items()}
    linked = lambda a, b: bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    group = smallest_reachable(list(texts), linked)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_signatures_estimate_similarity():
    known = WordHashes()
    one = shingle_set(" ".join(map(str, range(1000))), 1, known)
    two = shingle_set(" ".join(map(str, range(200, 1200))), 1, known)
    same = np.mean(signature(one, 150) == signature(two, 150))
    assert abs(same - 800 / 1200) < 0.15


def test_components_of_a_long_chain_and_a_star(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    links = [(a, b) for a, b in zip(order, order[1:])] + [(1000, k) for k in range(1001, 1200)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint").repartition(7)).collect()}
    assert got == {**dict.fromkeys(range(300), 0), **dict.fromkeys(range(1000, 1200), 1000)}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(12, 8))
    vectors = {k: (centers[k % 12] + rng.normal(scale=0.2, size=8)).tolist() for k in range(240)}
    vectors |= {300: vectors[7], 301: [2 * x for x in vectors[7]], 302: [0.0] * 8, 303: None, 304: [float("nan")] * 8, 305: [None] * 8, 306: [1.0, 2.0], 307: []}
    good = {k: np.array(v) for k, v in vectors.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    linked = lambda a, b: a in good and b in good and len(good[a]) == len(good[b]) and good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b]) >= 0.95
    group = smallest_reachable(list(vectors), linked)
    frame = spark.createDataFrame([(k, v, 0) for k, v in vectors.items()], "vec_id bigint, embedding array<double>, cell int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links(frame, cell_vectors=40).collect()}
    assert got == {a: (sum(linked(a, b) for b in vectors if a != b), group[a]) for a in vectors}


def test_exact_copies(spark):
    rows = [(1, "Ab É"), (2, "aB É"), (3, "ab é"), (4, None), (5, ""), (5, ""), (6, "x"), (None, "x")]
    docs = spark.createDataFrame([(i, t, "z") for i, t in rows], "doc_id bigint, text string, keep_id string").repartition(4)
    got = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(docs).collect())
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got == sorted([
        (0, 6, 2, False, sha("x")), (1, 2, 2, False, sha("ab É")), (2, 2, 2, True, sha("ab É")), (3, 3, 1, True, sha("ab é")), (4, 5, 3, False, sha("")),
        (5, 5, 3, True, sha("")), (5, 5, 3, True, sha("")), (6, 6, 2, True, sha("x")),
    ])
    kept = without_copies(docs.filter("doc_id IS NOT NULL"))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6]
