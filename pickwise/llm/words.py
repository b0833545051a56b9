"""Hashes of the words of whole texts, many texts at a time."""

from __future__ import annotations

import numpy as np

from pickwise.llm.encoding import mixed

_BASE = np.uint64(0x9E3779B97F4A7C15)
# A random value for each byte, so words that share letters don't share sums. A-Z count as a-z.
_BYTE = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64)
_BYTE[0x41:0x5B] = _BYTE[0x61:0x7B]

# Bytes that belong to words: anything but white space, or letters and digits alone. All
# characters beyond ASCII count as letters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTERS = np.zeros(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    LETTERS[_first : _last + 1] = True


def word_hashes(data: np.ndarray, bounds: np.ndarray, belongs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, A-Z in lower case, and where each text's words begin.

    ``data`` holds the UTF-8 bytes of texts in a row and ``bounds`` where each begins, with one
    more entry for the end. ``belongs`` tells for each byte whether it is part of a word.
    """
    inside = belongs[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[1:] > bounds[:-1]]
    first[edges] = inside[edges]  # a text's first word doesn't go on from the text before
    start = np.flatnonzero(first)
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    # A word is the sum of its bytes' values, each times a power of the base by its place.
    place = np.zeros(len(data), np.int64)
    place[start[0] :] = np.arange(start[0], len(data)) - np.repeat(start, np.diff(start, append=len(data)))
    powers = np.cumprod(np.full(int(place.max()) + 1, _BASE))
    values = np.where(inside, _BYTE[data] * powers[place], np.uint64(0))
    return mixed(np.add.reduceat(values, start)), np.searchsorted(start, bounds)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` successive words."""
    runs = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for i in range(size):
        runs = mixed(runs ^ words[i : i + len(runs)])
    return runs
