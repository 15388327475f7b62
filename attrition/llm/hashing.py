"""Hashes of many substrings at once, on the bytes of a block of texts.

A block's bytes are weighted by powers of an odd number and summed up; the difference of two
sums, divided by the first power, is then a polynomial hash of the bytes between them. Every
hash is final-mixed to 64 well-spread bits.

Such sums can't tell certain strings of a thousand bytes and more apart, whatever the weights. Words that
long are hashed by a digest of their bytes instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

BASE = 0x9E3779B97F4A7C15 | 1
UNBASE = pow(BASE, -1, 2**64)
BLOCK_BYTES = 2_000_000
"""Texts are hashed in blocks of about so many bytes, which bounds the memory of a task."""

LONG_WORD = 512
"""Words of so many bytes get a digest."""

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 2), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table


def mixed(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SubstringHashes:
    """Constant-time hashes of the substrings of one block."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._data = data
        self._sums = np.zeros(n + 1, np.uint64)
        weighted = _power_table(BASE, n + 1)[:n] * (data.astype(np.uint64) + np.uint64(1))
        np.cumsum(weighted, out=self._sums[1:])
        self._unpower = _power_table(UNBASE, n + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each substring [start, end)."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._unpower[starts])

    def of_words(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Like ``of``, but safe for strings of any length that don't overlap."""
        hashes = self.of(starts, ends)
        for i in np.flatnonzero(ends - starts >= LONG_WORD).tolist():
            hashes[i] = xxh3_64_intdigest(self._data[starts[i]:ends[i]].tobytes())
        return hashes

    def every(self, width: int) -> np.ndarray:
        """The hashes of all substrings of ``width`` bytes, as ``of`` gives them."""
        sums = self._sums
        return mixed((sums[width:] - sums[:-width]) * self._unpower[: max(len(sums) - width, 0)])


def blocks(texts: Sequence[bytes], most: int = BLOCK_BYTES) -> Iterator[slice]:
    """Runs of consecutive texts of about ``most`` bytes together; a longer text is one block."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield slice(start, i)
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield slice(start, len(texts))


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the blank-separated words of all texts, A-Z lowered, and each text's first word.

    The second array has one more entry than there are texts: text i has the words
    ``[first[i], first[i + 1])``.
    """
    data = LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    inside = np.concatenate(([False], ~BLANK[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return SubstringHashes(data).of_words(starts, ends), np.searchsorted(starts, text_ends)


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and each text's first shingle.

    A text with fewer words, but at least one, has the run of all its words as its only
    shingle, which equals no full shingle. Repeats are kept.
    """
    n = np.diff(first)
    step = np.uint64(BASE)
    rolled = words[: max(len(words) - width + 1, 0)].copy()
    for k in range(1, width):
        rolled = rolled * step + words[k: len(rolled) + k]
    counts = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    begins = np.concatenate(([0], np.cumsum(counts)))
    at = np.repeat(first[:-1] - begins[:-1], counts) + np.arange(begins[-1])
    out = rolled[np.minimum(at, max(len(rolled) - 1, 0))] if len(rolled) else np.zeros(len(at), np.uint64)
    for i in np.flatnonzero((n > 0) & (n < width)):
        value = int(n[i])
        for word in words[first[i]:first[i + 1]].tolist():
            value = (value * BASE + word) % 2**64
        out[begins[i]] = value ^ 0x5851F42D4C957F2D
    return mixed(out), begins
