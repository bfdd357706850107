"""Rolling hashes over the words of whole texts, vectorised with numpy.

Words are maximal runs of bytes other than space and ``\\x09``-``\\x0D``.
Every sum is taken modulo 2**64; multipliers are odd, so a prefix sum can be
divided by a power again and any run's hash follows from two prefix sums.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_rng = np.random.default_rng(20240611)
_BYTE = _rng.integers(1, 2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 2**64))


class _Powers:
    """Powers of a base and of its inverse, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base, self.inverse = base, _inverse(base)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            powers = []
            for factor in (self.base, self.inverse):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                powers.append(np.multiply.accumulate(steps))
            self.up, self.down = powers
        return self.up[:n], self.down[:n]


_POWERS = tuple(_Powers(b) for b in _BASE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a byte array."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~SPACE[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def byte_runs(data: np.ndarray, starts: np.ndarray, ends: list[np.ndarray]) -> list[np.ndarray]:
    """Hashes of the byte runs that begin at ``starts``, for each array of ends."""
    up, down = _POWERS[0].get(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=sums[1:])
    before, divide = sums[starts], down[starts]
    return [mix((sums[e] - before) * divide + (e - starts).astype(np.uint64)) for e in ends]


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word of a text."""
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    return byte_runs(data, starts, [ends])[0]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash per run of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = _POWERS[1].get(len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * down[:n])
