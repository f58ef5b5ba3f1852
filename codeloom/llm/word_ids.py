"""Token ids of whole texts by the column, for tokenizers that no token lets cross white space.

A column of texts is cut at white space and reduced to its distinct words by Arrow. Only these go
to the tokenizer, many to a line, and the ids of all texts are then gathered from theirs. Words
that occur more than once in a batch are remembered for the next ones. Which steps keep the ids
as they are is tried out on the loaded tokenizer; one that allows none gets whole texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are encoded in batches of about so many bytes.
BATCH_BYTES = 4_000_000
#: Words remembered by a worker, about 150 bytes each; longer words are not remembered.
REMEMBERED, LONGEST = 120_000, 40
#: Words encoded as one line.
LINE_WORDS = 100

_PROBE = "It's 12 o'clock,  said\tthe\n\n boy; été 中文 x-y  \n z... 3.14 ( OK ) SÃO?! End."
#: A letter before punctuation that ends the word: pieces of their own to any word pattern.
_MARKS_AT_END = r"([a-zß-öø-ÿ])([!-/:-@\[-`{-~]+)$"


def _gather(starts: np.ndarray, lengths: np.ndarray, values: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and values of the runs `which`, one after another."""
    sizes = lengths[which]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    small = np.int32 if max(len(values), int(offsets[-1])) < 2**31 else np.int64
    at = np.repeat((starts[which] - offsets[:-1]).astype(small), sizes)
    at += np.arange(len(at), dtype=small)
    return offsets, values[at]


class WordIds:
    """Call it with texts for the offsets of each text's ids and the ids of all of them."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends[i] = bool(suffix) and token.endswith(suffix)
        lower = pc.ascii_lower(_PROBE).as_py()
        self.by_word = self._whole([_PROBE])[0] == [i for ids in self._whole(lower.split()) for i in ids]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Lengths and ids of distinct words."""
        letters = [at for at, word in enumerate(words) if word.isalpha()]
        single = [at for at, word in enumerate(words) if not word.isalpha()]
        lines = [letters[at : at + LINE_WORDS] for at in range(0, len(letters), LINE_WORDS)]
        order, lengths, ids = [], [], []
        for line, found in zip(lines, self._whole([" ".join([words[k] for k in line]) for line in lines])):
            line_ids = np.array(found, np.uint32)
            ends = np.flatnonzero(self.ends[line_ids])
            if len(ends) != len(line):  # some letter counts as none here
                single += line
                continue
            order += line
            lengths.append(np.diff(ends, prepend=-1))
            ids.append(line_ids)
        for found in self._whole([words[k] for k in single]):
            lengths.append(np.array([len(found)]))
            ids.append(np.array(found, np.uint32))
        order = np.array(order + single, np.int64)
        sizes = np.concatenate([np.zeros(0, np.int64), *lengths])
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        offsets, values = _gather(np.cumsum(sizes) - sizes, sizes, np.concatenate([np.zeros(0, np.uint32), *ids]), back)
        return np.diff(offsets), values

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cut = pc.ascii_split_whitespace(texts)
        words = cut.flatten().dictionary_encode()
        which = words.indices.to_numpy()
        # Marks at the end of a word are taken apart, which leaves far fewer distinct words.
        apart = pc.ascii_split_whitespace(pc.replace_substring_regex(words.dictionary, _MARKS_AT_END, r"\1 \2"))
        parts = apart.flatten().dictionary_encode()
        of_word, part = np.diff(apart.offsets.to_numpy()), parts.indices.to_numpy()
        names = parts.dictionary.to_pylist()
        at = np.array([self.known.get(name, -1) for name in names], np.int64)
        new = np.flatnonzero(at < 0)
        lengths, ids = self._encode([names[k] for k in new])
        at[new] = len(self.starts) + np.arange(len(new))
        all_starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        all_lengths, all_ids = np.concatenate([self.lengths, lengths]), np.concatenate([self.ids, ids])

        times = np.bincount(part, np.repeat(np.bincount(which, minlength=len(of_word)), of_word), len(names))
        offsets, ids = _gather(all_starts, all_lengths, all_ids, at[part])
        word_ends = offsets[np.concatenate([[0], np.cumsum(of_word)])]
        offsets, ids = _gather(word_ends[:-1], np.diff(word_ends), ids, which)

        again = [k for k in new[times[new] > 1].tolist() if len(names[k]) <= LONGEST]
        if len(self.known) + len(again) > REMEMBERED:
            self._forget()
            again = again[:REMEMBERED]
        kept, kept_ids = _gather(all_starts, all_lengths, all_ids, at[again])
        self.known.update(zip([names[k] for k in again], range(len(self.starts), len(self.starts) + len(again))))
        self.starts = np.concatenate([self.starts, len(self.ids) + kept[:-1]])
        self.lengths, self.ids = np.concatenate([self.lengths, np.diff(kept)]), np.concatenate([self.ids, kept_ids])
        return offsets[cut.offsets.to_numpy() - cut.offsets[0].as_py()], ids

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts, "")
        lower = pc.ascii_lower(texts)
        whole = np.full(len(texts), not self.by_word)
        for token in self.special:  # such strings aren't words, and count in their own case only
            whole |= pc.match_substring(lower, token.lower()).to_numpy(zero_copy_only=False)
        offsets, ids = self._words(pc.if_else(pa.array(whole), "", lower) if whole.any() else lower)
        if whole.any():
            rows = [ids[a:b] for a, b in zip(offsets, offsets[1:])]
            for k, found in zip(np.flatnonzero(whole), self._whole(texts.filter(pa.array(whole)).to_pylist())):
                rows[k] = np.array(found, np.uint32)
            offsets, ids = np.concatenate([[0], np.cumsum([len(row) for row in rows])]), np.concatenate(rows)
        return offsets, ids


_loaded: dict[str, WordIds] = {}


def encoded(texts: pa.Array, tokenizer: str, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The first row, offsets and ids of consecutive slices of `texts`, each text closed by
    `end_id`; null counts as empty. Ids are little-endian unsigned 32-bit integers."""
    if tokenizer not in _loaded:  # one for all tasks of a Python worker
        _loaded[tokenizer] = WordIds(tokenizer)
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = int(sizes[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + BATCH_BYTES)))
        offsets, ids = _loaded[tokenizer](texts[start:stop])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        # Arrow keeps freed memory for itself, which adds up over the workers of an executor.
        pa.default_memory_pool().release_unused()
        yield start, offsets + np.arange(len(offsets)), ids
        start = stop
