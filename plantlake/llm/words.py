"""Words of a whole Arrow text column at once, as numpy arrays.

A word is a maximal run of characters other than space and the five ASCII control
characters from tab to carriage return. Words and word sequences are compared by 64-bit
polynomial hashes, so no Python object is made per word. Two different words collide
with probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

GAP = np.zeros(256, dtype=bool)
GAP[[0x20, *range(0x09, 0x0E)]] = True

PIECE_BYTES = 512 << 10
"""Text bytes handled at once; a longer single text is handled alone."""

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    return _powers(base, max(16, int(n).bit_length()))[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values, in order."""
    n = len(values)
    if n < width:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * powers(BASE, n), out=total[1:])
    return mix((total[width:] - total[:-width]) * powers(INVERSE, n - width + 1))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for ascending spans that do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, low + (1 << 18), side="right")))
        values = BYTE_VALUES[data[low : int(ends[to - 1])]]
        total = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=total[1:])
        first, last = starts[at:to] - low, ends[at:to] - low
        inverse = powers(INVERSE, len(values) + 1)
        out[at:to] = (total[last] - total[first]) * inverse[first] + (last - first).astype(np.uint64)
        at = to
    return mix(out)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the byte offset of each row, plus the end; a null row is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def pieces(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of bounded size, each with the index of its first row."""
    if not len(column):
        return
    _, offsets = utf8(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, side="right")) - 1)
        yield at, column.slice(at, to - at)
        at = to


@dataclass
class Words:
    """``starts`` and ``ends`` are byte positions in ``data``; row r has the words ``rows[r]`` to ``rows[r + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)


def find_words(column: pa.Array) -> Words:
    """Where the words of every row begin and end."""
    data, offsets = utf8(column)
    word = ~GAP[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    first[cuts] = word[cuts]
    cuts = cuts[cuts > 0] - 1
    last[cuts] = word[cuts]
    starts = np.flatnonzero(first)
    return Words(data, offsets, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds; empty ranges give zero."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])
