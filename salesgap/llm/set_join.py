"""Exact Jaccard similarity self-join over the sets in a single task.

Uses the two optimisations from Wang et al., "Leveraging set relations in exact set similarity
join" (2017): skipping entries within posting lists, and reusing results across near-identical sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np

from salesgap.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)


class SetJoin:
    """Joins sets given their full ``sizes`` and trailing ``tokens`` in a global order. Omitted tokens never match."""

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ):
        self._offsets, self._sizes = offsets, sizes
        self._part = threshold.numerator
        self._whole = threshold.denominator
        unique_tokens, self._tokens = np.unique(tokens, return_inverse=True)
        self._is_marked = np.zeros(len(unique_tokens), bool)
        self._owners = offsets_to_row_indices(offsets)

        # Build an inverted index of prefixes. Posting lists are split into blocks by set size, each sorted by position.
        self._prefix_lengths = np.maximum(
            np.diff(offsets) + 1 + (-self._part * sizes // self._whole), 0
        )
        entries = concat_ranges(offsets[:-1], self._prefix_lengths)
        set_ids = self._owners[entries]
        tokens = self._tokens[entries]
        positions = sizes[set_ids] - (offsets[set_ids + 1] - entries)
        order = np.lexsort((positions, sizes[set_ids], tokens))
        self._listed = set_ids[order]
        tokens = tokens[order]
        self._blocks = run_offsets(tokens, sizes[self._listed])
        self._block_sizes = sizes[self._listed[self._blocks[:-1]]]
        self._first_block = lengths_to_offsets(
            np.bincount(tokens[self._blocks[:-1]], minlength=len(unique_tokens))
        )
        self._block_and_position = (
            offsets_to_row_indices(self._blocks) << 32
        ) + positions[order]

    def answers(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each set id once, with the ids of all similar sets and their intersection sizes."""
        is_processed = np.zeros(len(self._sizes), bool)
        for probe_id in range(len(self._sizes)):
            if is_processed[probe_id]:
                continue
            candidates = self.candidates(probe_id)
            lengths = self._offsets[candidates + 1] - self._offsets[candidates]
            hits = self._among(
                self._tokens[concat_ranges(self._offsets[candidates], lengths)],
                self._tokens_of(probe_id),
            )
            matches, overlaps = self._similar(
                probe_id,
                candidates,
                np.diff(lengths_to_offsets(hits)[lengths_to_offsets(lengths)]),
            )
            yield probe_id, matches, overlaps

            pending_ids = matches[~is_processed[matches]]
            is_processed[probe_id] = is_processed[pending_ids] = True
            if len(pending_ids):
                yield from self._derived(probe_id, pending_ids)

    def candidates(self, probe_id: int) -> np.ndarray:
        """Return candidates from the prefix's posting lists, reading each block until the positional filter fails."""
        probe_tokens = self._tokens_of(probe_id)
        prefix = probe_tokens[: self._prefix_lengths[probe_id]]
        counts = self._first_block[prefix + 1] - self._first_block[prefix]
        blocks = concat_ranges(self._first_block[prefix], counts)
        min_overlap = self._least_overlap(
            self._sizes[probe_id], self._block_sizes[blocks]
        )
        ends = np.searchsorted(
            self._block_and_position,
            (blocks << 32) + self._block_sizes[blocks] - min_overlap,
            "right",
        )
        can_reach_overlap = (
            np.repeat(len(probe_tokens) - np.arange(len(prefix)), counts) >= min_overlap
        )
        starts = self._blocks[blocks]
        return np.flatnonzero(
            np.bincount(
                self._listed[
                    concat_ranges(
                        starts, np.maximum(ends - starts, 0) * can_reach_overlap
                    )
                ]
            )
        )

    def _derived(
        self, base_id: int, set_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Compute matches for ``set_ids`` incrementally, adjusting the base set's overlaps for the tokens that differ.

        These sets may have matches that the base set lacks, so its overlap with every set is computed first.
        """
        base_tokens = self._tokens_of(base_id)
        all_ids = np.arange(len(self._sizes))
        overlaps = self._holders(base_tokens)
        for set_id in set_ids.tolist():
            tokens = self._tokens_of(set_id)
            delta = self._holders(
                tokens[~self._among(tokens, base_tokens)]
            ) - self._holders(base_tokens[~self._among(base_tokens, tokens)])
            yield set_id, *self._similar(set_id, all_ids, overlaps + delta)

    def _similar(
        self, set_id: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_similar = (
            overlaps
            >= self._least_overlap(self._sizes[set_id], self._sizes[candidates])
        ) & (candidates != set_id)
        return candidates[is_similar], overlaps[is_similar]

    def _least_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        return -(-self._part * (size + other_sizes) // (self._part + self._whole))

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]

    def _among(self, tokens: np.ndarray, other_tokens: np.ndarray) -> np.ndarray:
        self._is_marked[other_tokens] = True
        is_member = self._is_marked[tokens]
        self._is_marked[other_tokens] = False
        return is_member

    @cached_property
    def _whole_lists(self) -> tuple[np.ndarray, np.ndarray]:
        return self._owners[np.argsort(self._tokens)], lengths_to_offsets(
            np.bincount(self._tokens)
        )

    def _holders(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each set contains."""
        postings, offsets = self._whole_lists
        set_ids = postings[
            concat_ranges(offsets[tokens], offsets[tokens + 1] - offsets[tokens])
        ]
        return np.bincount(set_ids, minlength=len(self._sizes))
