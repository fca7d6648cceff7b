"""SentencePiece encoding with subword regularisation: sample distinct segmentations of each full text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from salesgap.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    to_lists,
)
from salesgap.llm.lattice import Lattice, PieceModel
from salesgap.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    ship_library,
    slice_batches,
    spread,
)

_SAMPLES_SCHEMA = """doc_id long, sample int, ids array<int>, log_prob double, perturbed double, log_inclusion double,
              round_trip boolean"""


@lru_cache(maxsize=1)
def _load_model(path: str, alpha: float = 1.0) -> PieceModel:
    return PieceModel(path, alpha)


def _log_inclusion(margins: np.ndarray) -> np.ndarray:
    """Return log P(margin + Gumbel noise > 0) for each margin. For very negative margins, this tends to the margin."""
    return np.where(
        margins < -30, margins, np.log(-np.expm1(-np.exp(np.clip(margins, -30, 30))))
    )


def _sample(batch: pa.RecordBatch, model: PieceModel, samples: int) -> Columns:
    words, text_offsets = model.words(batch["text"])
    lattice = Lattice(model, words.dictionary)
    doc_seeds = batch["key"].to_numpy().view(np.uint64)
    word_counts = np.diff(text_offsets)
    word_seeds = np.repeat(doc_seeds, word_counts) + (
        samples * concat_ranges(0, word_counts)
    ).view(np.uint64)
    starts = lattice.word_starts[words.indices.to_numpy()]
    walks = [
        lattice.walk(starts, mix64(word_seeds + np.uint64(sample)))
        for sample in range(samples)
    ]

    records = []
    for row, (start, end) in enumerate(pairwise(text_offsets.tolist())):
        doc_walks = [(edges, offsets[start : end + 1]) for edges, offsets in walks]
        sampled_paths, threshold = lattice.search(
            doc_walks, np.random.default_rng(doc_seeds[row])
        )
        records += [
            (row, rank, *path, threshold) for rank, path in enumerate(sampled_paths, 1)
        ]
    rows, ranks, paths, log_probs, perturbed, thresholds = map(list, zip(*records))
    ids = lattice.piece[np.concatenate(paths)]
    offsets = lengths_to_offsets([len(path) for path in paths])
    texts = batch["text"].cast(pa.binary()).to_pylist()
    round_trips = [
        decoded == texts[row] for row, decoded in zip(rows, model.decode(ids, offsets))
    ]
    log_inclusion = _log_inclusion(np.subtract(log_probs, thresholds))
    return (
        batch["doc_id"].take(rows),
        ranks,
        to_lists(ids, offsets),
        log_probs,
        perturbed,
        log_inclusion,
        round_trips,
    )


def sample_segmentations(
    docs: DataFrame,
    model_file: str,
    samples: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``samples`` distinct segmentations of each row's ``text``, or all of them if fewer exist.

    Each output row has the ``ids``, the ``log_prob``, the ``perturbed`` score, its 1-based rank by that score in
    ``sample``, and whether it decodes to the original text. ``log_inclusion`` is the log inclusion probability,
    conditional on the noise of all other segmentations, so weighting by ``exp(log_prob - log_inclusion)`` is unbiased.

    Sampling is deterministic given ``seed``, ``doc_id`` and the text, so task retries and duplicate rows give
    the same results. A null id is a valid key. A null or empty text has a single, empty segmentation. A smaller
    ``alpha`` makes low-probability segmentations more likely.
    """
    if samples < 1:
        raise ValueError(f"samples must be at least 1, got {samples}")

    def sample_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            yield _sample(batch, _load_model(model_file, alpha), samples)

    return map_batches(
        spread(select_id_and_text(docs, f"xxhash64({seed}L, bigint(doc_id)) AS key")),
        sample_partition,
        _SAMPLES_SCHEMA,
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into the ``text`` column. Null decodes to an empty string, and invalid UTF-8 becomes U+FFFD."""
    ship_library(df.sparkSession)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        texts = _load_model(model_file).decode(*from_lists(ids))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return df.withColumn("text", decode("ids"))
