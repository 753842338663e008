"""Hashes of many short byte strings at once, for text that is worked on in numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spreads 64-bit numbers evenly."""
    x = x + np.uint64((seed + 1) * int(STEP) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    power, inverse = np.full(n, _BASE), np.full(n, _BASE_INVERSE)
    power[0] = inverse[0] = 1
    return np.cumprod(power), np.cumprod(inverse)


def hash_runs(block: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every longest run of bytes that are no gap.

    ``gap`` says for each of the 256 byte values whether it separates runs.
    """
    inside = np.concatenate(([False], ~gap[block], [False]))
    change = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = change[::2], change[1::2]
    power, inverse = _powers(max(1 << 21, 1 << int(len(block)).bit_length()))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[block] * power[: len(block)], dtype=np.uint64)))
    return mix((total[last] - total[first]) * inverse[first] + (last - first).astype(np.uint64)), first, last
