"""Hashes of byte spans, computed for whole arrays at once.

A span's hash is its polynomial in a fixed odd base modulo 2**64. Prefix sums
give every span of a buffer in constant time, and because the base has an
inverse, equal bytes hash alike wherever they stand. A final mix spreads the
values, so that ranges and remainders of them are even.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; distinct values stay distinct."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for later calls."""
    if len(_powers.get(base, ())) < max(n, 1):
        out = np.full(1 << max(n, 2).bit_length(), base, np.uint64)
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base][:n]


class SpanHashes:
    """Hashes of spans of one buffer of bytes or other integers."""

    def __init__(self, data: np.ndarray):
        terms = data.astype(np.uint64)
        terms += np.uint64(1)
        terms *= powers(BASE, len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.add.accumulate(terms, out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]``, length included."""
        raw = self.sums[ends] - self.sums[starts]
        raw *= powers(INVERSE, len(self.sums))[starts]
        raw += (ends - starts).astype(np.uint64)
        return mix(raw)
