"""Pack documents into training windows that each follow the target mixture of sources.

Each source is a token queue, and each window is one round of deficit round-robin (Shreedhar and
Varghese, 1995). On its turn, a queue is credited its share of the remaining capacity, emits as many
whole tokens as the credit covers, and carries the remainder into the next window as a deficit. The
share of an exhausted queue is redistributed to the others, so all windows but the last are full.

The deficits depend only on the number of preceding windows. Each task can therefore resume the
schedule at its own token offset, and the result matches a sequential run over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, expr, lit, rpad, xxhash64

from salesgap.functions import exprs
from salesgap.llm.arrays import from_binary, lengths_to_offsets, run_offsets, to_binary
from salesgap.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    slice_batches,
    materialize_step,
)
from salesgap.llm.tokens import END_ID, TOKEN_ID_DTYPE, load_encoder

WINDOW = 4096
# Fixed-point scale (units per token) for shares and deficits, so that all tasks compute identical values.
CREDIT_UNIT = 1 << 31

_QUEUED_SCHEMA = "doc_id long, source string, queue int, part int, place long, n_tokens long, ids binary"
_PIECES_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
             source string, ids binary"""


class RoundRobin:
    """Deficit round-robin schedule for queues with the given ``sizes`` and ``weights``, served in order of exhaustion."""

    def __init__(
        self, sizes: Mapping[int, int], weights: Mapping[int, float], window: int
    ):
        self.window = window
        self.tokens = sum(sizes.values())
        self.windows = -(-self.tokens // window)
        order = sorted(
            sizes,
            key=lambda queue: (
                round(sizes[queue] / self.tokens / weights[queue], 9),
                queue,
            ),
        )
        # Per queue: its share of the remaining capacity, its size, and the total size of all later queues.
        self.turns = {
            queue: (
                round(
                    CREDIT_UNIT
                    * weights[queue]
                    / sum(weights[other] for other in order[turn:])
                ),
                sizes[queue],
                sum(sizes[other] for other in order[turn + 1 :]),
            )
            for turn, queue in enumerate(order)
        }

    def after(
        self, queue: int, num_windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token counts emitted after ``num_windows`` by ``queue`` and by the queues served before it."""
        total_emitted = remaining = np.minimum(num_windows * self.window, self.tokens)
        for current_queue, (share, size, later_size) in self.turns.items():
            high, low = np.divmod(remaining, CREDIT_UNIT)
            emitted = np.clip(
                high * share + low * share // CREDIT_UNIT, remaining - later_size, size
            )
            if current_queue == queue:
                return emitted, total_emitted - remaining
            remaining = remaining - emitted
        raise KeyError(queue)

    def windows_of(self, queue: int, positions: np.ndarray) -> np.ndarray:
        """Find the window index of each of the queue's token ``positions`` by binary search."""
        windows = np.zeros(len(positions), np.int64)
        for bit in reversed(range(self.windows.bit_length())):
            windows[self.after(queue, windows + (1 << bit))[0] <= positions] += 1 << bit
        return windows

    def cut(
        self, queue: int, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split the documents delimited by queue positions ``bounds``. Return the pieces' bounds, windows and offsets."""
        start, stop = bounds[0], bounds[-1]
        first, last = self.windows_of(queue, np.array([start, stop - 1]))
        # A queue with less than one token per window is absent from most windows, so avoid enumerating those.
        is_dense = last - first < stop - start
        windows = (
            np.arange(first, last + 1)
            if is_dense
            else self.windows_of(queue, np.arange(start, stop))
        )
        emitted, emitted_by_earlier = self.after(queue, windows)
        turn_offsets = self.after(queue, windows + 1)[1] - emitted_by_earlier
        piece_bounds = np.union1d(bounds, np.maximum(emitted, start))
        turn = np.searchsorted(emitted, piece_bounds[:-1], "right") - 1
        return (
            piece_bounds,
            windows[turn],
            turn_offsets[turn] + piece_bounds[:-1] - emitted[turn],
        )


def pack_mixture(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = WINDOW,
    shares: Mapping[str, float] | None = None,
    max_queues: int = 64,
    end_id: int = END_ID,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and assign every token to exactly one piece of one window.

    Returns one row per piece. A piece covers ``length`` tokens from position ``start`` of document
    ``doc_id`` (``doc_tokens`` tokens in total) and is placed at ``offset`` in window ``sequence_id``.
    Each row also has the ``source`` and the token ``ids`` as 32-bit integers.
    A null text or source is treated as empty. Duplicate rows and rows with a null id are packed like any other.

    Args:
        shares: Target token proportions by source. Unlisted sources default to their share of the
            corpus, and all shares are then normalized. By default every window matches the corpus mixture.
        max_queues: Number of top sources by row count that get a dedicated queue, in addition to those
            listed in ``shares``. All other sources share one queue.
        seed: Seed for shuffling the documents within each queue.
    """
    shares = dict(shares or {})
    if window < 1 or not all(share > 0 for share in shares.values()):
        raise ValueError("the window and all shares must be positive")
    texts = select_id_and_text(docs, "coalesce(string(source), '') AS source")
    top_sources = (
        texts.groupBy("source")
        .count()
        .orderBy(desc("count"), "source")
        .take(max_queues)
    )
    sources = list(dict.fromkeys([*(row.source for row in top_sources), *shares]))
    queued = _enqueue(texts, sources, tokenizer_file, end_id, seed)

    # The queues are range-partitioned, so this collects at most one run per partition plus one per queue.
    sizes, run_starts = {}, {}
    for queue, partition_id, num_tokens in sorted(
        queued.groupBy("queue", "part").sum("n_tokens").collect()
    ):
        run_starts[queue, partition_id] = sizes.get(queue, 0)
        sizes[queue] = run_starts[queue, partition_id] + num_tokens
    explicit_weights = {
        queue_id: shares[source]
        for queue_id, source in enumerate(sources, 1)
        if source in shares
    }
    weights = {
        queue: explicit_weights.get(queue, size / sum(sizes.values()))
        for queue, size in sizes.items()
    }
    schedule = RoundRobin(sizes, weights, window)

    def assign_windows(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "ids"):
            queues, partition_ids, local_offsets = (
                batch[name].to_numpy() for name in ("queue", "part", "place")
            )
            offset_deltas = (
                local_offsets - lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1]
            )
            for first, end in pairwise(
                run_offsets(queues, partition_ids, offset_deltas)
            ):
                start = (
                    run_starts[queues[first], partition_ids[first]]
                    + local_offsets[first]
                )
                yield _split_into_pieces(
                    batch[first:end], schedule, queues[first], start
                )

    return map_batches(queued, assign_windows, _PIECES_SCHEMA)


def _enqueue(
    docs: DataFrame, sources: Sequence[str], tokenizer_file: str, end_id: int, seed: int
) -> DataFrame:
    """Tokenize documents and record each one's token offset (``place``) within its ``queue`` and partition (``part``)."""

    def tokenize(batches: Batches) -> Iterator[Columns]:
        queue_lengths = {}
        for batch in slice_batches(batches, "text"):
            for first, end in pairwise(run_offsets(batch["queue"].to_numpy())):
                run = batch[first:end]
                queue = batch["queue"][first].as_py()
                ids, offsets = load_encoder(tokenizer_file).encode(run["text"], end_id)
                local_offsets = queue_lengths.get(queue, 0) + offsets
                queue_lengths[queue] = local_offsets[-1]
                passthrough_cols = run.select(["doc_id", "source", "queue"]).columns
                partition_ids = [TaskContext.get().partitionId()] * len(run)
                yield *passthrough_cols, partition_ids, local_offsets[:-1], np.diff(
                    offsets
                ), to_binary(ids, offsets)

    queue = array_position(
        lit(list(sources)).cast("array<string>"), col("source")
    ).cast("int")
    keyed_docs = docs.withColumns(
        {"queue": queue, "draw": xxhash64(lit(seed), "doc_id", "source", "text")}
    )
    sorted_docs = keyed_docs.repartitionByRange("queue", "draw").sortWithinPartitions(
        "queue", "draw", "doc_id"
    )
    return materialize_step(map_batches(sorted_docs, tokenize, _QUEUED_SCHEMA))


def _split_into_pieces(
    run: pa.RecordBatch, schedule: RoundRobin, queue: int, start: int
) -> Columns:
    ids, offsets = from_binary(run["ids"], TOKEN_ID_DTYPE)
    piece_bounds, windows, window_offsets = schedule.cut(queue, start + offsets)
    piece_bounds -= start
    doc_indices = np.searchsorted(offsets, piece_bounds[:-1], "right") - 1
    return (
        run["doc_id"].take(doc_indices),
        piece_bounds[:-1] - offsets[doc_indices],
        np.diff(piece_bounds),
        np.diff(offsets)[doc_indices],
        windows,
        window_offsets,
        run["source"].take(doc_indices),
        to_binary(ids, piece_bounds),
    )


def assemble_windows(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per window with its ``n_tokens``, its ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces.

    A short window is padded with ``pad_id``, unless its length is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        *exprs(
            "sum(length) AS n_tokens",
            "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces",
        )
    )
    concatenated_ids = expr(
        "aggregate(pieces.ids, binary(''), (so_far, ids) -> concat(so_far, ids))"
    )
    target_bytes = expr(
        f"int({TOKEN_ID_DTYPE.itemsize} * if(bit_count(n_tokens) = 1, n_tokens, {window}))"
    )
    padded_ids = rpad(
        concatenated_ids,
        target_bytes,
        lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")),
    ).alias("ids")
    piece_cols = exprs("pieces.doc_id AS doc_ids", "pieces.offset AS offsets")
    return grouped.select("sequence_id", "n_tokens", padded_ids, *piece_cols)
