"""A minimal perfect hash function using about three bits per key (Limasset et al., 2017)."""

from dataclasses import dataclass

import numpy as np

from signalframe.llm.arrays import mix64, lengths_to_offsets

WORD_BITS = 64
BITS_PER_UNPLACED_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps a fixed set of ``n`` keys to the slots 0 to ``n - 1`` without collisions.

    Keys are hashed into a bit array. A key with no collision sets its bit, and colliding keys are
    rehashed into a smaller array at the next level. A key's slot is the rank of its bit, that is,
    the number of set bits before it.
    """

    level_words: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from distinct unsigned 64-bit integer ``keys``."""
        if not np.diff(np.sort(keys)).all():
            raise ValueError("a perfect hash needs distinct keys")
        levels = []
        while len(keys):
            num_words = -(-BITS_PER_UNPLACED_KEY * len(keys) // WORD_BITS)
            positions = _places(keys, len(levels), num_words)
            is_unique = np.bincount(positions, minlength=num_words * WORD_BITS) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        level_sizes = np.array([len(level) for level in levels], "<u8")
        return cls(level_sizes, np.concatenate([np.empty(0, "<u8"), *levels]))

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        values = np.frombuffer(data, "<u8")
        return cls(*np.split(values[1:], [int(values[0])]))

    def to_bytes(self) -> bytes:
        level_count = np.array([len(self.level_words)], "<u8")
        return np.concatenate([level_count, self.level_words, self.words]).tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key maps to -1 or to another key's slot."""
        word_ranks = lengths_to_offsets(np.bitwise_count(self.words))
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, level_offset in enumerate(lengths_to_offsets(self.level_words)[:-1]):
            positions = _places(keys[unresolved], level, int(self.level_words[level]))
            word_indices = level_offset + positions // WORD_BITS
            bit_masks = np.uint64(1) << (positions % WORD_BITS).astype(np.uint64)
            is_set = (self.words[word_indices] & bit_masks) != 0
            rank = word_ranks[word_indices] + np.bitwise_count(
                self.words[word_indices] & (bit_masks - np.uint64(1))
            )
            slots[unresolved[is_set]] = rank[is_set]
            unresolved = unresolved[~is_set]
        return slots


def _places(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    seed = mix64(np.array([level + 1]))
    return (mix64(keys ^ seed) % np.uint64(num_words * WORD_BITS)).astype(np.int64)
