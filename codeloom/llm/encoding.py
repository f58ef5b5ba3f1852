"""Token counts of whole texts, with each word encoded once and remembered.

A text is cut at spaces, which no token crosses, and its result is put together from its
words. Words not met before go to the tokenizer in batches of lines, since a call for each word
costs more than the word. Which cuts are safe is tried out on the loaded tokenizer; one that
allows none gets whole texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np

from codeloom.llm.shingles import LOWER_ASCII

#: Texts are handed on in batches of about so many characters.
BATCH_CHARS = 4_000_000
#: Words remembered at once in a task; the memory is emptied beyond it.
REMEMBERED = 1_000_000
#: New words encoded as one line.
LINE_WORDS = 100

_PROBE = "It's 12 o'clock,  said\tthe\n\n boy; été 中文 x-y  \n z... 3.14 ( OK ) End."
#: A space before more white space: tokens of white space may join the two.
_SPACE_RUN = re.compile(rb" (?:[\x09-\x0d\x1c-\x20]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)")
_BEFORE_WORD = re.compile(r"(?= \S)")
#: ASCII letters, then punctuation that no tokenizer pattern joins to them.
_WORD_AND_MARKS = re.compile(rb"( ?[A-Za-z]+)([.,!?;:]+)")


class Encoder:
    """`measure` turns a word's ids (as 32-bit integers in bytes) into the value wanted for it;
    `join` adds values up."""

    def __init__(self, path: str, measure: Callable, join: Callable):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.measure, self.join = measure, join
        self.known: dict[bytes, object] = {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        blanks, spaces = _PROBE.split(), _BEFORE_WORD.split(_PROBE)
        self.drops_space = self._same(_PROBE, blanks)
        self.cuts = self.drops_space or self._same(_PROBE, spaces)
        self.marks_apart = self._same("Aword.,!?;: b", ["Aword", ".,!?;:", " b"])
        self.folds_case = self._same(_PROBE, [_PROBE.encode().translate(LOWER_ASCII).decode()])
        # Tokens at a word's edge: its last one where spaces are dropped, else its first.
        suffix, edge = getattr(self.tokenizer.model, "end_of_word_suffix", None), np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        for token, i in self.tokenizer.get_vocab().items():
            edge[i] = token.endswith(suffix) if self.drops_space and suffix else token.startswith("\u0120")
        self.edge, self.plain = edge, re.compile(rb"[A-Za-z]+" if self.drops_space else rb" [A-Za-z]+")

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _same(self, text: str, parts: list[str]) -> bool:
        whole, *rest = self._encode([text, *parts])
        return whole.ids == [i for part in rest for i in part.ids]

    def _words(self, text: str) -> list[bytes]:
        if not self.cuts or any(token in text for token in self.special):
            return [text.encode()]
        data = text.encode()
        if self.drops_space:
            return (data.translate(LOWER_ASCII) if self.folds_case else data).split()
        if _SPACE_RUN.search(data):
            return [piece.encode() for piece in _BEFORE_WORD.split(text)]
        first, *rest = data.split(b" ")
        return [first, *map(b" ".__add__, rest)]

    def _ids(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each word with its ids. Words of ASCII letters are encoded a line of them at a time."""
        plain = [w for w in words if self.plain.fullmatch(w)] if self.cuts else []
        lines = [plain[at : at + LINE_WORDS] for at in range(0, len(plain), LINE_WORDS)]
        single = list(set(words).difference(plain))
        for line, found in zip(lines, self._encode([(b" " if self.drops_space else b"").join(line).decode() for line in lines])):
            ids = np.array(found.ids, "<u4")
            at = np.flatnonzero(self.edge[ids])
            if len(at) != len(line):
                single += line
                continue
            bounds = [0, *(4 * at + 4).tolist()] if self.drops_space else [*(4 * at).tolist(), 4 * len(ids)]
            raw = ids.tobytes()
            yield from ((word, raw[a:b]) for word, a, b in zip(line, bounds, bounds[1:]))
        for word, found in zip(single, self._encode([w.decode() for w in single])):
            yield word, np.array(found.ids, "<u4").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        """Remember the values of words not met before, marks at their ends taken apart."""
        apart = {}
        if self.marks_apart:
            apart = {word: found.groups() for word in words if (found := _WORD_AND_MARKS.fullmatch(word))}
        fresh = [w for w in {*(words - apart.keys()), *(part for parts in apart.values() for part in parts)} if w not in self.known]
        self.known.update((word, self.measure(ids)) for word, ids in self._ids(fresh))
        self.known.update({word: self.join(map(self.known.__getitem__, parts)) for word, parts in apart.items()})

    def __call__(self, texts: list[str | None]) -> Iterator:
        """One value for each text, in order; null counts as empty."""
        start = 0
        while start < len(texts):
            stop, chars = start, 0
            while stop < len(texts) and (stop == start or chars < BATCH_CHARS):
                chars += len(texts[stop] or "")
                stop += 1
            if len(self.known) > REMEMBERED:
                self.known.clear()
            cut = [self._words(text or "") for text in texts[start:stop]]
            self._learn(set().union(*cut) - self.known.keys())
            for words in cut:
                yield self.join(map(self.known.__getitem__, words))
            start = stop


_loaded: dict[tuple[str, str], Encoder] = {}


def _encoder(kind: str, path: str, measure: Callable, join: Callable) -> Encoder:
    """One encoder of each kind for all tasks of a Python worker."""
    if (kind, path) not in _loaded:
        _loaded[kind, path] = Encoder(path, measure, join)
    return _loaded[kind, path]


def length_encoder(path: str) -> Encoder:
    """Gives the number of tokens of a text."""
    return _encoder("lengths", path, lambda ids: len(ids) // 4, sum)
