"""Licence texts inside documents, found by winnowed fingerprints and confirmed by alignment.

Every licence wording is cut into runs of three words. Of each few neighbouring runs the one
with the smallest hash is its fingerprint, and documents are fingerprinted the same way, so
any longer stretch in common shares one. Where fingerprints meet, the wording is aligned with
the document around that place, which gives how much of it is there and from where to where.
Of several wordings that match one place, the one that fits it best is reported. SPDX
identifiers are read as they stand.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from codeloom.llm.license_texts import LICENSES, NAMING
from codeloom.llm.shingles import mix
from codeloom.llm.tables import read_table

#: Words in a run, and neighbouring runs of which one is a fingerprint.
RUN, WINDOW = 3, 3
#: Share of a wording's words that must be there, in order.
COVERAGE = 0.8
#: A wording is aligned where one in so many of its words is the place of a common fingerprint.
SPARSEST = 50
#: Wordings of fewer words are notices, which differ by little more than the licence's name.
NOTICE = 20
_WORD = re.compile(r"[a-z]+|[0-9]+")
_ID = r"\(*[a-z0-9][\w.+:-]*\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)", re.I)
_SPDX_PART = re.compile(r"(?:\b(?:AND|OR)\b|\bWITH[ \t]+[\w.+:-]+|[ \t()]+)|([\w.+:-]+)", re.I)


class _Vocabulary(dict):
    """Number of each word of the licences; 0 for any other. All numbers count as one word."""

    def __missing__(self, word: str) -> int:
        return self.get("0", 0) if word[0] <= "9" else 0


def fingerprints(words: np.ndarray) -> np.ndarray:
    """Positions of the winnowed runs of `words`, which are small integers."""
    hashes = mix(run_codes(words))
    if len(hashes) <= WINDOW:
        return np.array([hashes.argmin()]) if len(hashes) else np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def run_codes(words: np.ndarray) -> np.ndarray:
    if len(words) < RUN:
        return np.empty(0, np.uint64)
    runs = np.lib.stride_tricks.sliding_window_view(words.astype(np.uint64), RUN)
    return runs @ (np.uint64(1) << np.arange(0, 20 * RUN, 20, dtype=np.uint64))


def _common(wording: list[int], text: list[int]) -> tuple[int, int]:
    """Length of the longest common subsequence, and how much of `text` it needs from the start.

    Bit j of `row` is 0 where word j of the text adds one to the length (Hyyrö's algorithm).
    """
    places: dict[int, int] = defaultdict(int)
    for j, word in enumerate(text):
        places[word] |= 1 << j
    full = row = (1 << len(text)) - 1
    for word in wording:
        if found := row & places.get(word, 0):
            row = (row + found | row - found) & full
    added = full & ~row
    return added.bit_count(), added.bit_length()


def align(wording: list[int], text: list[int], start: int, band: int) -> tuple[int, int, int]:
    """Most words of `wording` found in order in `text` at most `band` words before `start` or after
    the place where it would end; with the places of the first and the last of them."""
    low = max(0, start - band)
    part = text[low : max(0, start + len(wording) + band)]
    n, end = _common(wording, part)
    _, size = _common(wording[::-1], part[:end][::-1])
    return n, low + end - size, low + end - 1


def spdx_identifiers(text: str) -> list[tuple[str, float, int, int]]:
    """Name, 1.0, start and end of each licence in SPDX lines; exceptions after WITH are none."""
    return [
        (part[1], 1.0, line.start(1) + part.start(1), line.start(1) + part.end(1))
        for line in _SPDX.finditer(text) for part in _SPDX_PART.finditer(line[1]) if part[1]
    ]


class LicenseFinder:
    def __init__(self, licenses: dict[str, str], coverage: float):
        self.names, self.coverage = list(licenses), coverage
        split = [_WORD.findall(text.lower()) for text in licenses.values()]
        words = {"0" if word[0] <= "9" else word for wording in split for word in wording}
        self.vocabulary = _Vocabulary({word: k + 1 for k, word in enumerate(sorted(words))})
        self.wordings = [[self.vocabulary[word] for word in wording] for wording in split]
        self.naming = [{self.vocabulary[word] for word in NAMING.intersection(wording)} if len(wording) < NOTICE else set() for wording in split]
        self.index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, wording in enumerate(self.wordings):
            codes = run_codes(np.array(wording))
            for at in fingerprints(np.array(wording)).tolist():
                self.index[int(codes[at])].append((k, at))
        self.codes = np.array(sorted(self.index), np.uint64)

    def _known(self, codes: np.ndarray) -> np.ndarray:
        """Which runs are fingerprints of a wording."""
        return self.codes[np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)] == codes

    def __call__(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """Name, coverage, start and end (in characters) of each licence in a text, in order."""
        named = spdx_identifiers(text or "")
        lowered = (text or "").lower()
        lowered = lowered if len(lowered) == len(text or "") else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        found = _WORD.findall(lowered)
        words = np.fromiter(map(self.vocabulary.__getitem__, found), np.int64, len(found))
        codes = run_codes(words)
        if not self._known(codes).any():
            return named
        at = fingerprints(words)
        starts: dict[int, list[int]] = defaultdict(list)
        for place in at[self._known(codes[at])].tolist():
            for k, inside in self.index[int(codes[place])]:
                starts[k].append(place - inside)
        places = [m.span() for m in _WORD.finditer(lowered)]
        listed, matches = words.tolist(), []
        for k, begins in starts.items():
            wording = self.wordings[k]
            band, k_begins, i = 2 + len(wording) // 10, sorted(begins), 0
            while i < len(k_begins):
                start, after = k_begins[i], bisect_right(k_begins, k_begins[i] + band)
                if after - i < len(wording) // SPARSEST:
                    i += 1
                    continue
                i = after  # those between are the same place, a few words inserted or left out
                n, first, last = align(wording, listed, start, 2 * band)
                if n >= self.coverage * len(wording) and self.naming[k].issubset(listed[first : last + 1]):
                    differing = len(wording) - n + last + 1 - first - n
                    matches.append((differing - n, places[first][0], places[last][1], self.names[k], n / len(wording)))
        kept: list[tuple[str, float, int, int]] = []
        for _, begin, end, name, share in sorted(set(matches)):
            if all(2 * (min(end, e) - max(begin, b)) <= min(end - begin, e - b) for _, _, b, e in kept):  # else the same place
                kept.append((name, share, begin, end))
        return sorted(kept + named, key=lambda match: match[2:])


def find_licenses(docs: DataFrame, licenses: dict[str, str] = LICENSES, coverage: float = COVERAGE) -> DataFrame:
    """A row (doc_id, license, coverage, start, end) for each licence wording and SPDX identifier in
    each document.

    `coverage` is the share of the wording's words found in order, `start` and `end` are
    character places in the whole text. Documents without any, null and empty ones included, give
    no row; repeated rows give theirs each; columns other than doc_id and text are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = LicenseFinder(licenses, coverage)
        for batch in batches:
            found = [(k, *match) for k, text in enumerate(batch.column("text")) for match in find(text.as_py())]
            rows, names, shares, starts, ends = zip(*found) if found else ((), (), (), (), ())
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                names=["doc_id", "license", "coverage", "start", "end"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, license string, coverage double, start bigint, end bigint")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence wordings in every document, with their coverage and place."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
