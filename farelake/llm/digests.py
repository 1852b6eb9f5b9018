"""Digests of all parts of a text at once."""

from __future__ import annotations

import numpy as np

BYTES, FACTORS = np.random.default_rng(13).integers(0, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def grams(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit digest of the ``size`` bytes from each place on; ``size`` is a power of two."""
    found, have = BYTES[data], 1
    while have < size:
        found, have = found[:-have] * FACTORS[have.bit_length()] + found[have:], 2 * have
    return found


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values
