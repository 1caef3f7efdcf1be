"""Vectorised work on the UTF-8 bytes of many texts at once.

An Arrow string column already holds its texts back to back in one buffer. These helpers find
words and lines in that buffer, hash them with a polynomial rolling hash, and find repeats, all
as numpy operations over the whole buffer instead of per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, so temporary arrays stay small. A
#: longer text makes a slice of its own and needs about 60 bytes of memory for each of its own.
SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_CODES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def as_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(data, offsets) of a string column; text i is data[offsets[i]:offsets[i + 1]], NULL is
    empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts, each of at most ``limit`` bytes or of one longer text."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
        yield lo, min(hi, n)
        lo = min(hi, n)


class SpanHasher:
    """Hashes of any spans of one buffer, from one pass over it."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * powers(_BASE, n), out=self._sums[1:])
        self._back = powers(_BASE_INVERSE, n + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        span = (self._sums[ends] - self._sums[starts]) * self._back[starts]
        return mixed(span + (ends - starts).astype(np.uint64) * _CODES[0])


    def rolling(self, size: int) -> np.ndarray:
        """The hashes of every ``size`` consecutive bytes."""
        if len(self._sums) <= size:
            return np.empty(0, dtype=np.uint64)
        return mixed((self._sums[size:] - self._sums[:-size]) * self._back[:-size])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): the runs of bytes other than space and tab to carriage return.

    ``first[i]`` is the index of the first word of text i; ``first[-1]`` counts all words. Words
    never reach across texts.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    here = inside[1:-1]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins, stops = here & ~inside[:-2], here & ~inside[2:]
    begins[edges] = here[edges]
    stops[edges - 1] = here[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def owners(first: np.ndarray) -> np.ndarray:
    """The text of every word (or line), from the index of each text's first one."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rolling hashes of every ``size`` consecutive items."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _BASE
        out += hashes[k:k + n]
    return mixed(out)


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(repeated, later): which keys occur twice or more, and for each key one fewer mark than
    it has occurrences."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = np.concatenate([[False], ranked[1:] == ranked[:-1], [False]])[:len(keys) + 1]
    repeated, later = np.empty(len(keys), dtype=bool), np.empty(len(keys), dtype=bool)
    repeated[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return repeated, later


def covered(marks: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` items lie in a marked window of ``size`` items."""
    at = np.flatnonzero(marks)
    change = np.zeros(n + 1, dtype=np.int8)
    change[at] = 1
    change[at + size] -= 1
    return np.cumsum(change, dtype=np.int32)[:n] > 0


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds."""
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
