"""Hashes of strings in a byte array, all at once."""

from __future__ import annotations

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)
RANDOM = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, the same for the same number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` values, best in its high bits; runs double until they are wide enough."""
    done, out, factor = 0, np.zeros(len(values) - width + 1, np.uint64), ODD
    part, n = values, 1
    while True:
        if width & n:
            out = out * factor + part[done : done + len(out)]
            done += n
        if done == width:
            return out
        part = part[:-n] * factor + part[n:]
        n, factor = 2 * n, np.uint64(int(factor) ** 2 % 2**64)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values."""
    n = 1
    while 2 * n <= width:
        values, n = np.minimum(values[:-n], values[n:]), 2 * n
    return np.minimum(values[: len(values) - (width - n)], values[width - n :]) if width > n else values
