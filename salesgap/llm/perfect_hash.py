"""Minimal perfect hashing of 128-bit keys, using about four bits per key.

Keys are hashed into a bit array. Keys without a collision set their bit, and the rest are rehashed into
a smaller level. A key's slot is the rank of its bit, i.e. the number of set bits before it (Limasset
et al., "Fast and scalable minimal perfect hashing for massive key sets", 2017).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from salesgap.llm.arrays import lengths_to_offsets, mix64

_BITS_PER_KEY = 2
_MAX_LEVELS = 200


def _positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
        % np.uint64(64 * num_words)
    ).astype(np.int64)


class PerfectHash:
    """Minimal perfect hash over keys given as rows of two uint64 values.

    ``bits`` stores all levels as 64-bit words, and ``levels`` stores their offsets.
    """

    def __init__(self, bits: np.ndarray, levels: np.ndarray):
        self.bits, self.levels = bits, levels
        self._ranks = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            num_words = -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _positions(keys, len(levels), num_words)
            is_singleton = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[positions]]
        return cls(
            np.concatenate(levels), lengths_to_offsets([len(level) for level in levels])
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return a unique slot in [0, n) for each of the n indexed keys. Unknown keys get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (first, end) in enumerate(pairwise(self.levels.tolist())):
            word, bit = np.divmod(_positions(keys[pending], level, end - first), 64)
            prefix_bits = self.bits[first + word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._ranks[first + word] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            if not len(pending):
                break
        return slots
