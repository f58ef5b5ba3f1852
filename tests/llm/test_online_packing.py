"""Packing with few open sequences: every id once, no padding, whatever the rows."""

import os
import random
import zlib

import numpy as np
import pytest

from codeloom.llm.online_packing import OpenSequences, Piece, pack_online
from codeloom.llm.word_ids import WordIds

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", "  ", "It's  'S don't, OK. X?!", "x<|endoftext|>  y", "A<|ENDOFTEXT|>b", "é ́x 中文 ÉTÉ... ß.", "a\x00b\x1cc", "word. " * 900, "y" * 3_000, *(f"text {k} of some words " * (k % 40) for k in range(300))]


def ids_of(texts, end=()):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORDS)
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, *end], "<u4") for t in texts]


def test_ids_by_word_equal_those_of_whole_texts():
    import pyarrow as pa

    encode = WordIds(WORDS)
    assert encode.by_word
    for texts in (TEXTS, TEXTS[::-1]):  # the second time with remembered words
        offsets, ids = encode(pa.array(texts, pa.string()))
        for text, a, b, expected in zip(texts, offsets, offsets[1:], ids_of(texts)):
            assert ids[a:b].tolist() == expected.tolist(), text


@pytest.mark.parametrize("capacity, rows", [(64, TEXTS), (4096, TEXTS), (64, TEXTS[:1]), (64, [])])
def test_every_id_lies_in_one_full_sequence(spark, capacity, rows):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(rows)], "doc_id bigint, text string, part string").repartition(5)
    packed = pack_online(docs, WORDS, capacity, open_sequences=4).toPandas()
    expected = ids_of(rows, [2])
    for row in packed.itertuples():
        assert row.ids_crc32 == zlib.crc32(expected[row.doc_id][row.start : row.start + row.length].tobytes())
        assert row.doc_tokens == len(expected[row.doc_id])
    for k, pieces in packed.sort_values("start").groupby("doc_id"):
        assert pieces.start.tolist() == [0, *pieces.length.cumsum().tolist()[:-1]] and pieces.length.sum() == len(expected[k])
    assert packed.doc_id.nunique() == len(rows)
    lengths = []
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        lengths.append(int(sequence.length.sum()))
    assert all(n == capacity or n < capacity and n & (n - 1) == 0 for n in lengths)
    assert len([n for n in lengths if n < capacity]) == (sum(map(len, expected)) % capacity).bit_count()


def test_few_documents_are_cut():
    rng, opened = random.Random(2), OpenSequences(4096, 64)
    for k in range(5000):
        opened.add(Piece(k, 0, np.zeros(rng.randint(1, 900), np.uint32), 0))
        assert len(opened.gaps) <= 64
    pieces = sum(map(len, opened.done)) + sum(map(len, opened.pieces.values()))
    assert pieces - 5000 < 0.8 * len(opened.done)  # one run of all ids would cut about one for each
