"""A blocked Bloom filter of 64-bit hashes for filtering rows without a shuffle. Each key maps to a single word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from salesgap.functions import exprs

_KEYS_PER_WORD = 4
# Offsets of the key's 6-bit fields, each of which selects one bit in its word.
_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """Approximate set membership with no false negatives and a false positive rate below 1% at capacity."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key: str, capacity: int) -> BloomFilter:
        """Build a filter of about ``2 * capacity`` bytes. Exceeding capacity only raises the false positive rate."""
        words = np.zeros(capacity // _KEYS_PER_WORD + 1, np.int64)
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))" for shift in _SHIFTS
        )
        by_word = df.groupBy(*exprs(f"pmod({key}, {len(words)}) AS word"))
        word_masks = by_word.agg(*exprs(f"bit_or({mask}) AS bits")).toArrow()
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        masks = np.bitwise_or.reduce([1 << (keys >> shift & 63) for shift in _SHIFTS])
        return self.words[keys % len(self.words)] & masks == masks


MATCH_ALL_FILTER = BloomFilter(np.array([-1]))
