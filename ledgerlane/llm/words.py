"""Vectorised hashing of the words of one text.

Words are runs of bytes other than space and the control characters tab to
carriage return, with A-Z lower-cased.  Hashes are 64-bit and the same in every
process.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def _power_table(n: int) -> np.ndarray:
    """The first `n` powers or more of the base, and those of its inverse."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, max(n, min(2 * _powers.shape[1], 1 << 20), 64)), np.uint64)
        steps[0], steps[1] = _BASE, pow(_BASE, -1, 1 << 64)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def distinct(x: np.ndarray) -> np.ndarray:
    """The sorted distinct values of an array, which is sorted in place."""
    x.sort()
    return x[np.concatenate([x[:1] == x[:1], x[1:] != x[:-1]])]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word of the text, in order; none for a null or blank text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    space = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64)
    # Spaces count as nothing, so a word's sum may run up to the next word.
    powers, inverse = _power_table(len(data))
    letters = _LETTER[data]
    letters *= powers[: len(data)]
    return mix(np.add.reduceat(letters, starts) * inverse[starts])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; a shorter text counts as one run."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k : len(words) - width + 1 + k]
    return distinct(mix(total))
