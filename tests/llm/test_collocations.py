"""Phrases and their scores against plain counting on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from codeloom.llm import collocations as C
from codeloom.llm.fm_index import FMIndex


def plain(rows, least, top):
    words, counts = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(found[k : k + size]) for k in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        rows = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[k : k + len(p)] == p for k in range(len(q))) for q, b in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, words[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_phrases_equal_plain_counts(spark, monkeypatch):
    rng = random.Random(8)
    names = ["the", "The", "of", "é", "É", "new", "york", "city", "hall", "a b", *(f"w{k}" for k in range(12))]
    texts = [(" ".join(rng.choice(["new york city hall", "of  the", *names]) + rng.choice(["", "", "", ".", ",\n", "\t", " ;"]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None])) for _ in range(200)]
    texts += [(None, "en"), ("", None), ("a a a a a a a a a", "fr"), ("one two " * 3_000, "fr"), ("?! .", "xx"), texts[0], texts[0]]
    docs = spark.createDataFrame([(text, lang, 1, "p") for text, lang in texts], "text string, lang string, n int, part string").repartition(3)
    monkeypatch.setattr(C, "SHARD_BYTES", 5_000)
    for least, top in ((5, 10_000), (3, 40)):
        got = sorted(tuple(row) for row in C.collocations(docs, least, top).collect())
        assert got == plain(texts, least, top)


def test_no_texts(spark):
    assert C.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_index_extends_to_both_sides():
    words = np.array([0, *np.random.default_rng(1).integers(0, 4, 300), 0])
    index, text = FMIndex(words, 4), "".join(map(str, words))
    of, word, two = index.extend(index.single_words(), left=True)
    two_names = [f"{a}{b + 1}" for a, b in zip(word, of)]
    of, word, three = index.extend(two, left=False)
    three_names = [two_names[k] + str(a) for k, a in zip(of, word)]
    of, word, four = index.extend(three, left=True)
    four_names = [str(a) + three_names[k] for k, a in zip(of, word)]
    for names, found in ((two_names, two), (three_names, three), (four_names, four)):
        expected = Counter(text[k : k + len(names[0])] for k in range(len(text)))
        assert dict(zip(names, found.count.tolist())) == {p: n for p, n in expected.items() if "0" not in p and len(p) == len(names[0])}
