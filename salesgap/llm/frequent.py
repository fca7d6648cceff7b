"""Find the most frequent keys (heavy hitters) of a table in bounded memory.

Implements the summary from Misra and Gries, "Finding repeated elements" (1982), merged as in
Agarwal et al., "Mergeable summaries" (2012).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from salesgap.llm.arrays import run_offsets


class MisraGries:
    """A frequency sketch of up to ``capacity`` keys that undercounts by at most ``1 / (capacity + 1)`` of the total."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.keys = np.empty(0, np.int64)
        self.counts = np.empty(0, np.int64)

    def add(self, keys: np.ndarray) -> None:
        keys, counts = self._decremented(*np.unique(keys, return_counts=True))
        keys = np.concatenate([self.keys, keys])
        counts = np.concatenate([self.counts, counts])
        order = np.argsort(keys, kind="stable")
        starts = run_offsets(keys[order])[:-1]
        self.keys, self.counts = self._decremented(
            keys[order[starts]], np.add.reduceat(counts[order], starts)
        )

    def _decremented(
        self, keys: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(keys) > self.capacity:
            counts = counts - np.sort(counts)[-self.capacity - 1]
        return keys[counts > 0], counts[counts > 0]


def merge_summaries(summaries: DataFrame, capacity: int) -> DataFrame:
    """Merge per-task summaries into at most ``capacity`` rows of ``key`` and ``count``.

    The result includes every key with more than ``1 / (capacity + 1)`` of all occurrences.
    """
    merged = summaries.groupBy("key").agg(F.sum("count").alias("count"))
    return merged.orderBy(desc("count"), "key").limit(capacity)
