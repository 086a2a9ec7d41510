"""64-bit hashes of any part of a text, computed for many parts at once."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
CODES = np.random.default_rng(1).integers(0, 1 << 64, 256, dtype=np.uint64)

_powers = np.ones((2, 1), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _base_powers(size: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2**64, at least ``size`` of each."""
    global _powers
    if _powers.shape[1] < size:
        steps = np.empty((2, max(size, 1 << 16)), np.uint64)
        steps[0], steps[1] = BASE, pow(BASE, -1, 1 << 64)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


class TextHash:
    """Polynomial hash of a byte string, so that equal parts have equal hashes wherever they stand."""

    def __init__(self, text: bytes) -> None:
        codes = np.frombuffer(text, np.uint8)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(CODES[codes] * _base_powers(len(codes))[1, : len(codes)], out=self.sums[1:])

    def parts(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of every part from ``start`` up to ``end``."""
        powers = _base_powers(len(self.sums))[0]
        return mix((self.sums[end] - self.sums[start]) * powers[start] + (end - start).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hash of every part of ``size`` bytes, by its start."""
        count = len(self.sums) - size
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[size:] - self.sums[:count]) * _base_powers(count)[0, :count] + np.uint64(size))
