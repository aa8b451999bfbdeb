"""Hashes of many substrings of a text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly."""
    h = h ^ (h >> np.uint64(31))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    return h


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, MULTIPLIER, np.uint64), np.full(size, pow(MULTIPLIER, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def substring_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``text[start:end]``, from running sums of the whole text."""
    up, down = _powers(max(1 << 20, 1 << len(text).bit_length()))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * up[:len(text)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])
