"""Vectorised helpers for Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
HASHED_BYTES = 1 << 19
# Odd multipliers of well-mixed 64-bit hashes.
_BASE = 0x9E3779B97F4A7C15
_MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The slices ``picks`` of ``values``, joined."""
    taken = lengths[picks]
    ends = np.cumsum(taken)
    shift = np.repeat(starts[picks] - (ends - taken), taken)
    return values[np.arange(len(shift)) + shift]


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of Arrow batches with about ``size`` bytes of text each, whole rows."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    out = np.full(n, base % 2**64, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(_MIX[0])
    x = (x ^ (x >> np.uint64(29))) * np.uint64(_MIX[1])
    return x ^ (x >> np.uint64(32))


class Substrings:
    """64-bit hashes of any substrings of one buffer, each in constant time.

    The buffer holds bytes, or 64-bit hashes that stand for longer symbols.
    """

    _byte_values = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)

    def __init__(self, data: np.ndarray):
        self.inverse = powers(pow(_BASE, -1, 2**64), len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = self._byte_values[data] if data.dtype == np.uint8 else data
        np.cumsum(values * powers(_BASE, len(data)), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words that follow each other in ``data``, taken ``HASHED_BYTES`` at a time.

    Equal words have equal hashes wherever they stand, so memory does not grow with the text.
    """
    cuts = np.searchsorted(starts, np.arange(0, len(data) + HASHED_BYTES, HASHED_BYTES)).tolist()
    out = np.empty(len(starts), np.uint64)
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            first = starts[a]
            out[a:b] = Substrings(data[first:ends[b - 1]]).hashes(starts[a:b] - first, ends[a:b] - first)
    return out
