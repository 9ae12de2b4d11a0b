"""Words of whole texts as numpy arrays, read straight from Arrow string buffers.

The corpus operators look at every word of every text.  Splitting into Python
strings would cost more than all their other work, so a task scans the UTF-8
bytes of a slice of documents at once: a table of 256 entries says which bytes
belong to a word, and words are (start, end) positions with a 64-bit hash of
their bytes.  Slices are bounded by bytes, so memory does not depend on the
number of rows in an Arrow batch; a single longer text is a slice of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21


def word_bytes(*gaps: tuple[int, int]) -> np.ndarray:
    """Which byte values belong to words: all but those in the ``gaps`` (first, last)."""
    table = np.ones(256, dtype=bool)
    for first, last in gaps:
        table[first:last + 1] = False
    return table


# Words end at ASCII white space only, or at anything but digits, letters and non-ASCII.
SPACED = word_bytes((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = word_bytes((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 3
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES_LOWER = _CODES[LOWER]
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table, dtype=np.uint64)
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class Words(NamedTuple):
    """Words of a slice of documents; row ``r`` has words ``first[r]:first[r + 1]``."""

    data: np.ndarray     # the slice's bytes
    bounds: np.ndarray   # where each row begins in data, and the end
    start: np.ndarray    # of each word in data
    end: np.ndarray
    first: np.ndarray

    @property
    def per_row(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_row)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes, A-Z taken as a-z if ``lower``."""
        powers, inverses = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        codes = _CODES_LOWER if lower else _CODES
        np.cumsum(codes[self.data] * powers[:len(self.data)], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * inverses[self.start])


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row begins; null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None else
            np.zeros(0, dtype=np.uint8)), offsets


def find_words(data: np.ndarray, offsets: np.ndarray, belongs: np.ndarray) -> Words:
    """The maximal runs of bytes that ``belongs`` allows, within each row."""
    bounds = offsets - offsets[0]
    data = data[offsets[0]:offsets[-1]]
    inside = belongs[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, bounds, start, end, np.searchsorted(start, bounds))


def give_back() -> None:
    """Return freed memory to the system.  Python workers serve one stage after another, and what the
    allocators keep for them would add up in an executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)      # where the C library has it
    if trim:
        trim(0)


def slices(column: pa.Array, limit: int = SLICE_BYTES
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of at most ``limit`` bytes together, or one longer row:
    (first row, end row, data, offsets)."""
    data, offsets = texts_of(column)
    i, n = 0, len(column)
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1
        j = min(max(j, i + 1), n)
        yield i, j, data, offsets[i:j + 1]
        i = j
    give_back()


def word_slices(column: pa.Array, belongs: np.ndarray, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) of each slice of a string column."""
    for i, j, data, offsets in slices(column, limit):
        yield i, j, find_words(data, offsets, belongs)


def runs_hash(h: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive entries of ``h`` (across rows too)."""
    count = max(len(h) - n + 1, 0)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        out *= np.uint64(_BASE)
        out += h[i:i + count]
    return mix(out)


def run_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Positions whose ``n`` consecutive words lie in one row."""
    lengths = np.maximum(np.diff(first) - n + 1, 0)
    total = int(lengths.sum())
    return np.arange(total) + np.repeat(first[:-1] - (np.cumsum(lengths) - lengths), lengths)


def ids_of(column: pa.Array) -> np.ndarray:
    """Integer ids as int64; null becomes the largest value, after every real id."""
    return column.cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
