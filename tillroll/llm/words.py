"""Words of a text and hashes of runs of words.

A word is a run of bytes other than the ASCII white space characters, which is
how ``bytes.split`` cuts. Hashes are 64 bits wide and the same in every
process. Runs of words are hashed from the hashes of their words, so a rolling
window costs a few vector operations for a whole text.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_MASK = (1 << 64) - 1


def _odd_numbers(n: int) -> np.ndarray:
    """Odd multipliers, one for each place in a window."""
    return np.array([xxh3_64_intdigest(i.to_bytes(4, "little")) | 1 for i in range(n)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences between ``values`` over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` words, by its first word. Equal runs
    have equal hashes in any text."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    # Doubling: runs of 1, 2, 4, ... words are joined into the width asked for.
    total, done, run, size = None, 0, hashes, 1
    factors = _FACTORS
    left = width
    while left:
        if left & 1:
            part = run[done : done + n]
            total = part.copy() if total is None else mix(total) * factors[size % 61] + part
            done += size
        left >>= 1
        if left:
            run = mix(run[: len(run) - size]) * factors[size % 59] + run[size:]
            size *= 2
    return mix(total)


_FACTORS = _odd_numbers(64)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """The distinct runs of ``width`` words, sorted by hash; a shorter text is
    one run, and a text without words has none."""
    if 0 < len(hashes) < width:
        return window_hashes(hashes, len(hashes)) ^ np.uint64(len(hashes))
    runs = np.sort(window_hashes(hashes, width))
    return runs[np.append(True, runs[1:] != runs[:-1])] if len(runs) else runs
