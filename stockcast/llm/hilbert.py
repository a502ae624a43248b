"""Positions on a Hilbert curve for many points at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Curve positions of integer points ``cells (n, dims)`` with ``bits`` bits a coordinate; ``bits * dims <= 63``.

    Coordinates turn into the curve's transposed index by undoing its
    reflections and axis swaps from the highest bit down, then a Gray decode;
    interleaving the bits gives the position.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        high, below = np.int64(1 << level), np.int64((1 << level) - 1)
        for i in range(dims):
            flip = (x[i] & high) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(flip, below, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    gray = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        gray ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= gray
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = (keys << 1) | ((x[i] >> level) & 1)
    return keys
