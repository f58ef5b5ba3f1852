"""Word shingles of a text as arrays of 64-bit hashes, computed a whole text at a time."""

from __future__ import annotations

import numpy as np
import xxhash

#: Lower-cases A-Z only; every other byte stays as it is.
LOWER_ASCII = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_ODD = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hash of each word seen so far; emptied when it holds `limit` words, so memory is bounded."""

    def __init__(self, limit: int = 150_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (two xor-shift-multiply steps)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: str | None, size: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of `size` words, with A-Z lower-cased.

    Words are separated by ASCII white space. A text of fewer words gives one hash, of the
    whole sequence; a text without words (or null) gives none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER_ASCII).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(size, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        rolled = mix(rolled * _ODD + hashes[k : len(words) - width + 1 + k])
    return np.unique(rolled)
