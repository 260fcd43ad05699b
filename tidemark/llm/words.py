"""Words and word n-grams of whole Arrow batches of text, hashed with numpy.

A word is a run of bytes other than the ASCII white space characters (space
and 0x09 to 0x0D).  All functions work on slices of a part of the text at a
time, so their memory does not depend on the number of rows in a batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 250_000
_BASE = 0x9E3779B97F4A7C15 | 1
_GRAM_BASE = 0xC2B2AE3D27D4EB4F | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def give_back() -> None:
    """Return freed memory to the system.

    Python workers outlive their task, and what one keeps is missing in the next.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambling, so that hashes order and bucket evenly."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_BYTES, _GRAMS = _Powers(_BASE), _Powers(_GRAM_BASE)


def _span_hash(codes: np.ndarray, start: np.ndarray, end: np.ndarray, powers: _Powers) -> np.ndarray:
    """Polynomial hash of ``codes[start:end]`` for each span, from one running sum."""
    up, down = powers.upto(len(codes) + 1)
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


@dataclass
class Words:
    """The words of some consecutive rows.

    ``first`` has one entry more than there are rows: row ``r`` owns words
    ``first[r]`` up to ``first[r + 1]``.  ``start`` and ``end`` are byte
    positions in ``data``.
    """

    rows: slice
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``k`` words within a row, and ``first`` for them."""
        counts = np.maximum(np.diff(self.first) - (k - 1), 0)
        first = np.concatenate(([0], np.cumsum(counts)))
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], counts)
        return _span_hash(self.hash, at, at + k, _GRAMS), first


def words_of(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[Words]:
    """The words of each row, some rows at a time; a NULL text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if len(texts) == 0:
        return
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    everything = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + _SLICE_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        data = everything[offsets[row] : offsets[stop]]
        if lower:
            data = _LOWER[data]
        edges = offsets[row : stop + 1] - offsets[row]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~_SPACE[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[edges] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        hashes = _span_hash(_BYTE_CODE[data], start, end, _BYTES)
        yield Words(slice(row, stop), data, start, end, hashes, np.searchsorted(start, edges))
        row = stop
