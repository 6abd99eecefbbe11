"""A minimal perfect hash function for 128-bit keys, built from a cascade of bit arrays (Limasset et al., 2017)."""

from typing import NamedTuple

import numpy as np

from magnetide.llm.arrays import mix64

# Each level allocates two bits per remaining key, for a total of about 3.3 bits per key.
_BITS_PER_KEY = 2
_WORD_BITS = 64


class PerfectHash(NamedTuple):
    """Maps ``n`` distinct keys to slots 0 to ``n - 1`` without storing the keys.

    Each key sets a bit in the first level where it has no collision. Its slot is that bit's rank: the number of set
    bits before it. Keys are passed as two arrays holding their ``high`` and ``low`` unsigned 64-bit halves.
    """

    level_bits: list[int]
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build the hash function for the given keys, which must be distinct."""
        levels = []
        while len(high):
            size = -(-len(high) * _BITS_PER_KEY // _WORD_BITS) * _WORD_BITS
            positions = _positions(high, low, len(levels), size)
            is_unique = np.bincount(positions, minlength=size) == 1
            levels.append(is_unique)
            high = high[~is_unique[positions]]
            low = low[~is_unique[positions]]
        bits = b"".join(
            np.packbits(level, bitorder="little").tobytes() for level in levels
        )
        return cls.from_bits([len(level) for level in levels], bits)

    @classmethod
    def from_bits(cls, level_bits: list[int], bits: bytes) -> "PerfectHash":
        """Deserialize the hash function from ``level_bits`` and the raw bytes of ``words``."""
        words = np.frombuffer(bits, "<u8")
        popcounts = np.bitwise_count(words)
        return cls(level_bits, words, np.cumsum(popcounts, dtype=np.int32) - popcounts)

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        offset = 0
        for level, size in enumerate(self.level_bits):
            word_idx, bit_idx = np.divmod(
                offset + _positions(high[pending], low[pending], level, size),
                _WORD_BITS,
            )
            mask = np.uint64(1) << bit_idx.astype(np.uint64)
            found = self.words[word_idx] & mask != 0
            bit_ranks = self.ranks[word_idx] + np.bitwise_count(
                self.words[word_idx] & (mask - np.uint64(1))
            )
            slots[pending[found]] = bit_ranks[found]
            pending, offset = pending[~found], offset + size
        return slots


def _positions(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(high + np.uint64(level)) ^ low) % np.uint64(size)).astype(
        np.int64
    )
