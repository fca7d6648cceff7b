"""Build SentencePiece segmentation lattices and sample segmentations without replacement.

A segmentation's probability is proportional to the product of its pieces' weights. Adding Gumbel noise
to every log-probability and taking the top ``k`` is equivalent to sampling without replacement. The noise is
drawn top-down during an A* search, so it is generated only for branches adjacent to the emitted paths
(Maddison et al., "A* sampling", 2014; Kool et al., "Stochastic beams and where to find them", 2019).
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from salesgap.llm.arrays import from_binary, lengths_to_offsets, run_offsets, to_binary

# UTF-8 character length, indexed by leading byte; 0 for continuation bytes.
_CHARACTER_BYTES = np.repeat(np.array([1, 0, 2, 3, 4], np.uint8), [128, 64, 32, 16, 16])
# Two double-precision Gumbel samples differ by less than this, so branches that trail by this much can be pruned.
_NOISE_SPAN = 41.0
# Knuth's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(6364136223846793005)
_INCREMENT = np.uint64(1442695040888963407)


class PieceModel:
    """A SentencePiece vocabulary with byte fallback, stored as a byte trie with log-weights scaled by ``alpha``.

    A unigram model's scores are log-probabilities. A BPE model only ranks its pieces, so they are weighted
    by Zipf's law. Texts are not normalised, so decoding is lossless.
    """

    def __init__(self, path: str, alpha: float = 1.0):
        model = SentencePieceProcessor(model_file=path)
        ids = list(range(model.get_piece_size()))
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if model.unk_id() in self.byte_ids:
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text"
            )
        surfaces = {
            piece: model.id_to_piece(piece)
            .replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
            .encode()
            for piece in ids
            if not any(
                check(piece)
                for check in (
                    model.is_byte,
                    model.is_control,
                    model.is_unknown,
                    model.is_unused,
                )
            )
        }
        self._index(surfaces)
        surfaces |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        self._surfaces = pa.array(
            [surfaces.get(piece, b"") for piece in ids], pa.large_binary()
        )
        scores = np.array([model.get_score(piece) for piece in ids])
        if np.array_equal(scores, np.rint(scores)):
            inverse_ranks = 1 / np.arange(1, len(ids) + 1)
            inverse_ranks[self.byte_ids] = inverse_ranks[-1]
            scores = np.log(inverse_ranks / inverse_ranks.sum())
        self.log_weights = alpha * scores

    def _index(self, surfaces: dict[int, bytes]) -> None:
        prefixes = sorted(
            {
                surface[:end]
                for surface in surfaces.values()
                for end in range(len(surface) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.transitions = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        self._are_joined = np.zeros((256, 256), bool)
        self._are_joined[:, _CHARACTER_BYTES == 0] = True
        for prefix in prefixes[1:]:
            self.transitions[states[prefix[:-1]], prefix[-1]] = states[prefix]
            if len(prefix) > 1:
                self._are_joined[prefix[-2], prefix[-1]] = True
        self.piece_of_state = np.full(len(states), -1, np.int32)
        self.piece_of_state[[states[surface] for surface in surfaces.values()]] = list(
            surfaces
        )

    def words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at boundaries that no piece can span, and return the words and per-text word offsets.

        Each non-empty text is first given SentencePiece's dummy prefix, a leading space.
        """
        data, offsets = from_binary(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._are_joined[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def decode(self, ids: np.ndarray | pa.Array, offsets: np.ndarray) -> list[bytes]:
        """Decode each row of ids to bytes. Control and null ids produce no output."""
        data, piece_offsets = from_binary(self._surfaces.take(ids))
        return [
            text.removeprefix(b" ")
            for text in to_binary(data, piece_offsets[offsets]).to_pylist()
        ]


class Lattice:
    """The segmentation lattice of a set of distinct words. Nodes are byte positions, and edges are pieces.

    Node 0 is the terminal node of every word, and the others are numbered in order of distance from it. A node's
    edges are stored contiguously, longest first. ``log_prob`` is each edge's log-probability given its source node.
    """

    def __init__(self, model: PieceModel, words: pa.Array):
        data, offsets = from_binary(words)
        bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        positions = np.argsort(
            bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0))),
            kind="stable",
        )
        node_at = np.zeros(len(data) + 1, np.int64)
        node_at[positions] = np.arange(1, len(data) + 1)
        self.word_starts = node_at[offsets[:-1]]

        matches = []
        is_covered = np.zeros(len(data), bool)
        starts = positions
        states = np.zeros(len(positions), np.int64)
        while len(starts):
            length = len(matches) + 1
            states = model.transitions[states, data[starts + (length - 1)]]
            pieces = model.piece_of_state[states]
            match_starts = starts[pieces >= 0]
            matches.append((match_starts, length, pieces[pieces >= 0]))
            is_covered[match_starts[_CHARACTER_BYTES[data[match_starts]] == length]] = (
                True
            )
            active = np.flatnonzero((states > 0) & (bytes_left[starts] > length))
            starts, states = starts[active], states[active]
        uncovered = np.flatnonzero(~is_covered)
        matches.insert(0, (uncovered, 1, model.byte_ids[data[uncovered]]))

        degrees = np.bincount(
            node_at[np.concatenate([match_starts for match_starts, _, _ in matches])],
            minlength=len(node_at),
        )
        self.first_edge = lengths_to_offsets(degrees)
        self.piece = np.empty(degrees.sum(), np.int32)
        self.target = np.empty(degrees.sum(), np.int64)
        next_free = self.first_edge.copy()
        for match_starts, length, pieces in reversed(matches):
            nodes = node_at[match_starts]
            edges = next_free[nodes]
            next_free[nodes] = edges + 1
            self.piece[edges], self.target[edges] = pieces, node_at[
                match_starts + length
            ] * (bytes_left[match_starts] > length)
        self._weigh(
            model.log_weights[self.piece], run_offsets(bytes_left[positions]) + 1
        )

    def _weigh(self, log_weights: np.ndarray, level_offsets: np.ndarray) -> None:
        """Compute edge probabilities with the backward algorithm, whose path sums are the exact A* heuristic."""
        log_backward = np.zeros(len(self.first_edge) - 1)
        for start, end in pairwise(level_offsets.tolist()):
            edges = slice(self.first_edge[start], self.first_edge[end])
            log_weights[edges] += log_backward[self.target[edges]]
            log_backward[start:end] = np.logaddexp.reduceat(
                log_weights[edges], self.first_edge[start:end] - edges.start
            )
        first_edges = self.first_edge[1:-1]
        degrees = np.diff(self.first_edge[1:])
        self.log_prob = log_weights - np.repeat(log_backward[1:], degrees)

        # Probability of taking any other edge. For a dominant edge, sum the others, since 1 - p could round to zero.
        probs = np.exp(self.log_prob)
        is_dominant = probs > 0.75
        other_probs = np.repeat(
            np.add.reduceat(probs * ~is_dominant, first_edges), degrees
        )
        with np.errstate(divide="ignore"):
            self._log_other = np.log(np.where(is_dominant, other_probs, 1 - probs))
        # Integer sums are exact, so a word's sample does not depend on the other words in the lattice.
        cumulative = lengths_to_offsets((probs * 2**32).astype(np.int64))
        self._draw_limit = cumulative[1:] - np.repeat(cumulative[first_edges], degrees)
        self._draw_limit[first_edges + degrees - 1] = 2**32

    def walk(
        self, nodes: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample an independent path from each node to the end of its word, and return the edges and offsets."""
        steps = []
        lengths = np.zeros(len(nodes), np.int64)
        path_ids = np.arange(len(nodes))
        while len(path_ids):
            seeds = seeds * _MULTIPLIER + _INCREMENT
            draws = (seeds >> 32).view(np.int64)
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(draws >= self._draw_limit[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[draws[pending] >= self._draw_limit[edges[pending]]]
            steps.append((path_ids, edges))
            lengths[path_ids] = len(steps)
            nodes = self.target[edges]
            active = np.flatnonzero(nodes > 0)
            path_ids = path_ids[active]
            nodes = nodes[active]
            seeds = seeds[active]
        offsets = lengths_to_offsets(lengths)
        paths = np.empty(offsets[-1], np.int64)
        for step, (path_ids, edges) in enumerate(steps):
            paths[offsets[path_ids] + step] = edges
        return paths, offsets

    def search(
        self, walks: Sequence[tuple[np.ndarray, np.ndarray]], rng: np.random.Generator
    ) -> tuple[list[tuple[np.ndarray, float, float]], float]:
        """Return a text's top paths with their log-probabilities and perturbed scores, plus the next-best score.

        A branch contains the paths that share a prefix with an emitted path and then exclude certain edges.
        Branches are prioritised by their highest perturbed score. The path with that score is distributed as an
        ordinary sample, so it is taken from the text's pre-sampled ``walks``, one per requested path.
        """
        samples, frontier, tie_breaker = [], [], count()
        for edges, word_offsets in walks:
            if not samples:
                score = rng.gumbel()
                depth = 0
                excluded = []
                path = edges[word_offsets[0] : word_offsets[-1]]
            elif frontier:
                priority, _, parent_path, depth, excluded = heapq.heappop(frontier)
                next_word = np.count_nonzero(self.target[parent_path[:depth]] == 0) + 1
                suffix = edges[word_offsets[next_word] : word_offsets[-1]]
                score = -priority
                path = np.concatenate(
                    [parent_path[:depth], self._finish_word(excluded, rng), suffix]
                )
            else:
                break
            prefix_log_probs = np.concatenate([[0], np.cumsum(self.log_prob[path])])
            samples.append((path, prefix_log_probs[-1], score))

            log_masses = prefix_log_probs[depth:-1] + self._log_other[path[depth:]]
            if excluded:
                log_masses[0] = prefix_log_probs[depth] + np.logaddexp.reduce(
                    self.log_prob[self._others([*excluded, path[depth]])]
                )
            cutoff = (
                np.partition(log_masses, -len(walks))[-len(walks)]
                if len(log_masses) > len(walks)
                else -np.inf
            )
            steps = np.flatnonzero(log_masses > cutoff - _NOISE_SPAN)
            # No branch can score higher than the path just emitted, so truncate the Gumbel noise at that score.
            priorities = np.logaddexp(
                -score, -log_masses[steps] - rng.gumbel(size=len(steps))
            )
            top_k = priorities.argsort()[: len(walks)]
            for priority, step in zip(
                priorities[top_k].tolist(), steps[top_k].tolist()
            ):
                branch_excluded = [*(excluded if step == 0 else ()), path[depth + step]]
                heapq.heappush(
                    frontier,
                    (priority, next(tie_breaker), path, depth + step, branch_excluded),
                )
        return samples, -frontier[0][0] if frontier else -np.inf

    def _others(self, edges: list[int]) -> list[int]:
        """Return the other outgoing edges of the source node of ``edges``."""
        node = self.first_edge.searchsorted(edges[0], "right") - 1
        return [
            edge
            for edge in range(self.first_edge[node], self.first_edge[node + 1])
            if edge not in edges
        ]

    def _finish_word(self, excluded: list[int], rng: np.random.Generator) -> list[int]:
        path, choices = [], self._others(excluded)
        while choices:
            path.append(
                max(choices, key=lambda edge: self.log_prob[edge] + rng.gumbel())
            )
            node = self.target[path[-1]]
            choices = range(self.first_edge[node], self.first_edge[node + 1])
        return path
