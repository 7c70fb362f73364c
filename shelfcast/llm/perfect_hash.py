"""A minimal perfect hash: distinct keys of 128 bits to numbers from 0 without gaps.

Each level has a bit for about every half key.  Keys that meet no other key at
their bit are settled there; the others go on to the next level.  A key's number
is the count of set bits before its own.  That makes some three bits for a key,
and the keys themselves are not kept.
"""

from __future__ import annotations

import numpy as np


def mix(value: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def _places(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    step = np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    return mix(keys[:, 0] ^ mix(keys[:, 1] + step)) % np.uint64(64 * words)


class PerfectHash:
    """``levels`` are bit arrays in words of 64 bits."""

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        set_bits = np.bitwise_count(np.concatenate([*levels, np.empty(0, np.uint64)])).astype(np.int64)
        self.before = np.split(np.cumsum(set_bits) - set_bits, np.cumsum([len(level) for level in levels])[:-1]) if levels else []

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` has two unsigned 64-bit columns; no key may occur twice."""
        levels = []
        while len(keys):
            words = len(keys) // 32 + 1
            places = _places(keys, len(levels), words).astype(np.int64)
            alone = np.bincount(places, minlength=64 * words) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[places]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; other keys than those of the build get any number, or -1."""
        found, open_ = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.levels, self.before, strict=True)):
            places = _places(keys[open_], level, len(bits))
            word, bit = (places >> np.uint64(6)).astype(np.int64), places & np.uint64(63)
            here = (bits[word] >> bit & np.uint64(1)).astype(bool)
            earlier = np.bitwise_count(bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[here]] = (before[word] + earlier)[here]
            open_ = open_[~here]
        return found
