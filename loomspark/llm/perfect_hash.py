"""Minimal perfect hashing of integer keys with numpy.

Each level is a bit array of twice as many places as keys are left.  Keys that are alone in their place
stay there; the others go on to the next level.  A key's number is the count of set bits before its own, so n keys
take the numbers 0 to n - 1, about 4 bits a key are stored, and a look-up costs the same however many keys there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from loomspark.llm.word_hashes import mix

ROOM = 2
LEVEL_STEP = 0x9E3779B97F4A7C15


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64((level + 1) * LEVEL_STEP % 2**64)
    return (mix(keys.astype(np.uint64) + salt) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key that do not depend on its place; a foreign key has the stored ones once in 2**32."""
    return (mix(~keys.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)


@dataclass
class PerfectHash:
    """``bits`` holds all levels in turn, each from its entry in ``starts``; ``before`` counts set bits per byte."""

    bits: np.ndarray
    starts: np.ndarray
    before: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Number distinct 64-bit keys."""
        levels, starts = [], [0]
        while len(keys):
            size = -(-ROOM * len(keys) // 8) * 8
            places = _places(keys, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            starts.append(starts[-1] + size)
            keys = keys[~alone[places]]
        bits = np.concatenate([np.empty(0, np.uint8), *levels])
        return cls.load(bits, np.array(starts, np.int64))

    @classmethod
    def load(cls, bits: np.ndarray, starts: np.ndarray) -> PerfectHash:
        return cls(bits, starts, np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)]))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key; a key that was not there gets -1 or the number of another."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self.starts[:-1], self.starts[1:])):
            place = start + _places(keys[left], level, int(end - start))
            byte, bit = place >> 3, (place & 7).astype(np.uint8)
            held = (self.bits[byte] >> bit) & 1 == 1
            below = self.bits[byte] & ((np.uint8(1) << bit) - np.uint8(1))
            found[left[held]] = (self.before[byte] + np.bitwise_count(below))[held]
            left = left[~held]
        return found
