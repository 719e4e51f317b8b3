"""Vectorised text primitives for Arrow batches inside Spark tasks.

Texts are handled as one run of UTF-8 bytes per slice of a batch, so that
words, lines and windows are found and hashed with whole-array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Hashes and places take some 30 times the memory of the text that they describe.
SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def texts_of(column: pa.Array) -> pa.Array:
    """The column as large strings, null as empty."""
    return pc.fill_null(pc.cast(column, pa.large_string()), "")


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``limit`` bytes each; a longer text stands alone."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start, done = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield start, stop
        done, start = int(ends[stop - 1]), stop


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each begins (and the last ends)."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all their bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


PAGE = 16  # powers of the base are products of one from each of two short tables


@lru_cache(maxsize=None)
def _page_powers(base: int) -> np.ndarray:
    table = np.full(1 << PAGE, base, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def powers(size: int) -> np.ndarray:
    """The first powers of the hash base."""
    pages = _page_powers(pow(BASE, 1 << PAGE, 1 << 64))[:(size >> PAGE) + 1]
    return np.multiply.outer(pages, _page_powers(BASE)[:min(size, 1 << PAGE)]).ravel()[:size]


def inverse_powers(at: np.ndarray) -> np.ndarray:
    """The inverse of the hash base, raised to each of the given numbers."""
    inverse = pow(BASE, -1, 1 << 64)
    return _page_powers(pow(inverse, 1 << PAGE, 1 << 64))[at >> PAGE] * _page_powers(inverse)[at & ((1 << PAGE) - 1)]


class SpanHash:
    """64-bit hashes of any spans of one symbol sequence.

    Equal spans get equal hashes wherever they stand; different ones collide
    with a chance of about 2^-64 a pair.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        values = symbols.astype(np.uint64)
        values += np.uint64(1)
        values *= powers(len(symbols))
        np.cumsum(values, out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * inverse_powers(starts))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than white space, and the
    number of the first word of each text (and of all words last)."""
    solid = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(SPACE[data], out=solid[:-1])
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid[:-1] & ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(first[:-1])
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For items counted by ``bounds`` (as from ``word_spans``): the text each belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sums_by(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds; 0 where a range is empty."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which have occurred before."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    later = np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    anywhere = later.copy()
    anywhere[order[:-1]] |= same
    return anywhere, later


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in rising order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values
