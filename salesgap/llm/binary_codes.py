"""Learned binary codes for vectors, with Hamming radius search.

Codes are learned by iterative quantization (Gong and Lazebnik, 2011) and searched with multi-index
hashing (Norouzi, Punjani and Fleet, 2012). A code is a row of substrings of up to 16 bits each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from salesgap.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# Rotation fitting converges when the objective's relative improvement falls below this threshold.
_TOLERANCE = 1e-4


def _fit_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation that minimizes binary quantization error, starting from a random initialization."""
    rotation = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2))[0]
    objective = 0.0
    while True:
        u, singular_values, vt = np.linalg.svd(
            projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0)
        )
        if singular_values.sum() <= objective * (1 + _TOLERANCE):
            return rotation
        rotation = u @ vt
        objective = singular_values.sum()


@dataclass(frozen=True)
class BinaryQuantizer:
    """Encodes unit vectors as binary codes, with one sign bit per learned hyperplane."""

    centre: np.ndarray
    planes: np.ndarray
    substring_bits: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_substrings: int, substring_bits: int, seed: int
    ) -> BinaryQuantizer:
        """Fit a rotation of the sample's principal axes, concatenating several if there are more bits than axes."""
        rng = np.random.default_rng(seed)
        num_bits = num_substrings * substring_bits
        centre = sample.mean(axis=0)
        centred = sample - centre
        axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :num_bits]
        planes = [
            axes @ _fit_rotation(centred @ axes, rng)
            for _ in range(0, num_bits, axes.shape[1])
        ]
        return cls(centre, np.hstack(planes)[:, :num_bits], substring_bits)

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        centred = unit_vectors - self.centre
        bit_weights = 1 << np.arange(self.substring_bits, dtype=np.uint16)
        substring_planes = np.hsplit(
            self.planes, self.planes.shape[1] // self.substring_bits
        )
        return np.column_stack(
            [(centred @ planes > 0) @ bit_weights for planes in substring_planes]
        )


class MultiIndex:
    """An index with one hash table per substring, mapping substring values to row indices.

    With ``m`` tables, a code within ``s * m + a`` bits of the query is within ``s`` bits in one of the
    first ``a + 1`` substrings, or within ``s - 1`` in another. Each probe (a table and a bit-flip mask)
    therefore has a minimum radius at which it is required, and probes are sorted by that radius.
    """

    def __init__(self, codes: np.ndarray, substring_bits: int):
        num_tables = codes.shape[1]
        self.codes = codes
        self.bits = num_tables * substring_bits
        self._table_starts = np.arange(num_tables) << substring_bits
        buckets = (codes + self._table_starts).ravel()
        self._sizes = np.bincount(buckets, minlength=num_tables << substring_bits)
        self._starts = lengths_to_offsets(self._sizes)
        self._rows = (np.argsort(buckets) // num_tables).astype(np.int32)

        table_ids, flip_masks = np.divmod(
            np.arange(num_tables << substring_bits), 1 << substring_bits
        )
        min_radii = (
            np.bitwise_count(flip_masks).astype(np.int64) * num_tables + table_ids
        )
        order = np.argsort(min_radii, kind="stable")
        self._probe_tables = table_ids[order]
        self._probe_flips = flip_masks[order]
        self._probes_below = lengths_to_offsets(np.bincount(min_radii))

    def probe(self, code: np.ndarray, previous_radius: int, radius: int) -> np.ndarray:
        """Return candidate rows from buckets required by ``radius`` but not ``previous_radius``. Rows may repeat."""
        probes = slice(
            self._probes_below[previous_radius + 1], self._probes_below[radius + 1]
        )
        buckets = (code + self._table_starts)[
            self._probe_tables[probes]
        ] ^ self._probe_flips[probes]
        return self._rows[concat_ranges(self._starts[buckets], self._sizes[buckets])]


class HammingBall:
    """Incremental search for indexed codes within an increasing Hamming ``radius`` of a query code."""

    def __init__(self, index: MultiIndex, code: np.ndarray):
        self.radius = -1
        self._index = index
        self._code = code
        self._is_seen = np.zeros(len(index.codes), bool)
        self._outside = np.empty(0, np.int32)
        self._distances = np.empty(0, np.int32)

    def widen(self, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Expand the search to ``radius`` and return the newly included rows and their Hamming distances."""
        candidates = self._index.probe(self._code, self.radius, radius)
        candidates = np.sort(candidates[~self._is_seen[candidates]])
        new_rows = candidates[run_offsets(candidates)[:-1]]
        self._is_seen[new_rows] = True
        new_distances = np.bitwise_count(self._index.codes[new_rows] ^ self._code).sum(
            axis=1, dtype=np.int32
        )
        rows = np.concatenate([self._outside, new_rows])
        distances = np.concatenate([self._distances, new_distances])
        is_inside = distances <= radius
        self.radius, self._outside, self._distances = (
            radius,
            rows[~is_inside],
            distances[~is_inside],
        )
        return rows[is_inside], distances[is_inside]
