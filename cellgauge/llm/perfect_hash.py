"""A minimal perfect hash over 128-bit keys, based on Limasset, Rizk, Chikhi and Peterlongo (2017)."""

from typing import NamedTuple

import numpy as np

from cellgauge.llm.arrays import lengths_to_offsets, mix64

_BITS_PER_KEY = 2


class PerfectHash(NamedTuple):
    """Maps n keys to slots 0 to n - 1 without storing the keys, using about five bits per key.

    A key is hashed into successive bit arrays until it has no collision. Its slot is the number
    of set bits before its own. `level_bounds` holds the offsets of those arrays in `words`, and
    `ranks` counts the set bits before each word.
    """

    words: np.ndarray
    ranks: np.ndarray
    level_bounds: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash from distinct keys, given as rows of two unsigned 64-bit halves."""
        levels = []
        while len(keys):
            n_bits = 64 * -(-_BITS_PER_KEY * len(keys) // 64)
            bit_idx = _bit_position(keys, len(levels), n_bits)
            has_single_key = np.bincount(bit_idx, minlength=n_bits) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[bit_idx]]
        words = np.concatenate([np.empty(0, np.uint64), *levels])
        ranks = lengths_to_offsets(np.bitwise_count(words))[:-1].astype(np.uint32)
        return cls(
            words,
            ranks,
            lengths_to_offsets(np.array([len(level) for level in levels], np.int64)),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to another key's slot or to -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, n_words in enumerate(np.diff(self.level_bounds).tolist()):
            word_idx, bit_idx = np.divmod(
                _bit_position(keys[pending], level, 64 * n_words), 64
            )
            word_idx += self.level_bounds[level]
            mask = np.uint64(1) << bit_idx.astype(np.uint64)
            is_set = self.words[word_idx] & mask != 0
            slots[pending[is_set]] = (
                self.ranks[word_idx] + np.bitwise_count(self.words[word_idx] & mask - 1)
            )[is_set]
            pending = pending[~is_set]
            if not len(pending):
                break
        return slots


def _bit_position(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + level) ^ keys[:, 1]) % n_bits).astype(np.int64)
