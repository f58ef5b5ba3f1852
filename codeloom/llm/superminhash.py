"""SuperMinHash signatures: each set element deals its ranks out over all slots by a random
permutation of its own, which makes the slots' estimates less variable than independent hashes.

Element x has, for step j = 0, 1, ..., a random fraction r and a slot drawn from those it has
not used yet; a slot keeps the smallest j + r over all elements. A slot that holds a value
below j can't change from step j on, so the steps end as soon as every slot is that low. All
elements of a set take each step together: a set of many elements needs one step.
"""

from __future__ import annotations

import numpy as np

from codeloom.llm.shingles import mix

_STEP = 0xD1B54A32D192ED03
_EMPTY = np.uint32(0xFFFFFFFF)


def signature(elements: np.ndarray, slots: int) -> np.ndarray:
    """Slot values as 32-bit integers: the step in the high 8 bits, the fraction below.

    `elements` are distinct well-mixed 64-bit hashes, at least one; `slots` is at most 255.
    """
    low = np.full(slots, _EMPTY, np.uint32)
    rows, order = np.arange(len(elements)), None
    for step in range(slots):
        drawn = mix(elements + np.uint64(_STEP * (step + 1) & 0xFFFFFFFFFFFFFFFF))
        rank = (drawn & np.uint64(0xFFFFFF)).astype(np.uint32) | np.uint32(step << 24)
        pick = step + ((drawn >> np.uint64(32)) % np.uint64(slots - step)).astype(np.int64)
        if step == 0:
            slot = first = pick
        else:
            if order is None:  # what step 0 has done to each element's permutation
                order = np.tile(np.arange(slots, dtype=np.uint8), (len(elements), 1))
                order[rows, first] = 0
            slot = order[rows, pick]
            order[rows, pick] = order[:, step]
        np.minimum.at(low, slot, rank)
        if low.max() < (step + 1) << 24:
            break
    return low


def band_hashes(low: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit hash for each band of consecutive slots."""
    parts = low.reshape(bands, -1).astype(np.uint64)
    out = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(parts.shape[1]):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + parts[:, k])
    return out
