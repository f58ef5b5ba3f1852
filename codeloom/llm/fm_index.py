"""A two-way FM-index over word numbers that finds phrases up to a given length.

The Burrows-Wheeler transform lists, in the order of the words that follow, the word before each
place. All places of a phrase are then one interval, and the words in it are those that extend the
phrase to the left. A second index of the words in reverse does the same to the right. Only the
first few words after a place decide its order, which is all that short phrases need.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Phrases(NamedTuple):
    """Equally long phrases: the interval starts of each in both indexes, and its places."""

    left: np.ndarray
    right: np.ndarray
    count: np.ndarray


def _context_order(words: np.ndarray, depth: int) -> np.ndarray:
    """All places in the order of the next `depth` words."""
    rank, width = words.astype(np.int64), 1
    while True:
        key = rank * (int(rank.max()) + 1) + np.roll(rank, -width)
        width *= 2
        if width >= depth:
            return np.argsort(key, kind="stable")
        rank = np.unique(key, return_inverse=True)[1]


class _Transform:
    def __init__(self, words: np.ndarray, depth: int):
        self.before = words[_context_order(words, depth) - 1]
        # Where a place's interval goes when the phrase is extended by the word before it.
        self.moved = np.empty(len(words), np.int64)
        self.moved[np.argsort(self.before, kind="stable")] = np.arange(len(words))


class FMIndex:
    """`words` are numbers from 1 on, with 0 between stretches and at both ends. Phrases have up to
    `depth` words and never hold a 0."""

    def __init__(self, words: np.ndarray, depth: int):
        self.words = int(words.max(initial=0)) + 1
        self.to_left, self.to_right = _Transform(words, depth), _Transform(words[::-1], depth)
        self.counts = np.bincount(words, minlength=self.words)

    def single_words(self) -> Phrases:
        """The words 1, 2, ... as phrases."""
        starts = np.cumsum(self.counts) - self.counts
        return Phrases(starts[1:], starts[1:], self.counts[1:])

    def extend(self, phrases: Phrases, left: bool) -> tuple[np.ndarray, np.ndarray, Phrases]:
        """All phrases one word longer: the number of the phrase extended, the word added at the
        left or else at the right, and their intervals."""
        index, start, other = (self.to_left, phrases.left, phrases.right) if left else (self.to_right, phrases.right, phrases.left)
        offsets = np.cumsum(phrases.count) - phrases.count
        places = np.repeat(start - offsets, phrases.count) + np.arange(int(phrases.count.sum()))
        key = np.repeat(np.arange(len(start)), phrases.count) * self.words + index.before[places]
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        count, (extended, word) = np.diff(first, append=len(key)), np.divmod(key[first], self.words)
        # In the other index the longer phrases divide the interval in the order of the added word.
        here, there = index.moved[places[order[first]]], other[extended] + first - offsets[extended]
        real = word > 0
        longer = Phrases(*(x[real] for x in ((here, there, count) if left else (there, here, count))))
        return extended[real], word[real], longer
