"""Hashes of all substrings of one buffer, computed with numpy over prefix sums."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_tables: dict[int, np.ndarray] = {}


def _powers(factor: int, size: int) -> np.ndarray:
    """The first powers of a factor modulo 2**64; the largest table so far is kept."""
    if len(_tables.get(factor, ())) < size:
        table = np.full(size, factor, np.uint64)
        table[0] = 1
        _tables[factor] = np.cumprod(table, dtype=np.uint64)
    return _tables[factor]


#: A random odd 64-bit number for each byte value.
_BYTE_CODES = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spreads the entropy of each key over all 64 bits, one to one."""
    keys = keys ^ (keys >> np.uint64(32))
    keys *= np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(32)
    return keys


class SubstringHashes:
    """Equal substrings get equal 64-bit hashes, wherever in whatever buffer they start."""

    def __init__(self, data: np.ndarray):
        self._inverse = _powers(pow(_BASE, -1, 2**64), len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        codes = _BYTE_CODES[data]
        codes *= _powers(_BASE, len(data) + 1)[: len(data)]
        np.cumsum(codes, out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of each window of `width` bytes, by its start."""
        if len(self._sums) <= width:
            return np.empty(0, np.uint64)
        hashes = self._sums[width:] - self._sums[:-width]
        hashes *= self._inverse[: len(hashes)]
        return mix(hashes)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values, from running minima of blocks."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])
