"""Score document quality with a byte-level convolutional network. Scores depend only on the text.

Null text is treated as empty. Every input row is scored separately, including duplicate rows and rows
with a null id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from salesgap.functions import exprs
from salesgap.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from salesgap.llm.convnet import CHUNK_BYTES, ByteConvNet, chunk_texts, train
from salesgap.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    ship_library,
    slice_bounds,
    slice_batches,
    spread,
    materialize_step,
)

THRESHOLD = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    chunks_per_example: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> ByteConvNet:
    """Train a classifier to predict ``labels.quality`` from document text, joined on ``doc_id``.

    The training set is capped at ``max_examples`` hash-sampled documents, each reduced to at most
    ``chunks_per_example`` evenly spaced chunks (16 MB in total by default). Labels other than 0 and 1
    are ignored, and conflicting labels resolve to 0. Unless both classes are present, the model predicts
    the smoothed positive rate for every text, which is 0.5 if there are no examples.
    """

    def sample_chunks(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            chunks, offsets = chunk_texts(batch["text"])
            chunk_counts = np.diff(offsets)
            sample_sizes = np.minimum(chunk_counts, chunks_per_example)
            strides = np.repeat(
                (chunk_counts - 1) / np.maximum(sample_sizes - 1, 1), sample_sizes
            )
            indices = np.repeat(offsets[:-1], sample_sizes) + np.rint(
                concat_ranges(0, sample_sizes) * strides
            ).astype(np.int64)
            yield batch["draw"], batch["quality"], to_binary(
                chunks[indices].ravel(), lengths_to_offsets(sample_sizes) * CHUNK_BYTES
            )

    texts = select_id_and_text(docs)
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(quality) AS quality"
    ).filter("quality IN (0, 1)")
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(*exprs("min(quality) AS quality", f"xxhash64({seed}, doc_id) AS draw"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy("draw")
        .limit(max_examples)
    )
    labelled_docs = texts.join(broadcast(materialize_step(sampled_labels)), "doc_id")
    examples = map_batches(
        labelled_docs, sample_chunks, "draw long, quality int, chunks binary"
    )
    sample = examples.orderBy("draw", "chunks").limit(max_examples).toArrow()
    data, offsets = from_binary(sample["chunks"])
    return train(
        data.reshape(-1, CHUNK_BYTES),
        offsets // CHUNK_BYTES,
        sample["quality"].to_numpy(),
        steps,
        seed,
    )


def _score(docs: DataFrame, model: ByteConvNet) -> Column:
    ship_library(docs.sparkSession)

    @arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        slice_scores = [
            model.probabilities(texts[first:end]) for first, end in slice_bounds(texts)
        ]
        return pa.array(np.concatenate([[], *slice_scores]))

    # Mark the UDF as nondeterministic so that Spark does not push it down or re-evaluate it when used in a filter.
    return predict_proba.asNondeterministic()(col("text").cast("string"))


def score_quality(docs: DataFrame, model: ByteConvNet) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is high quality."""
    return spread(select_id_and_text(docs)).select(
        "doc_id", _score(docs, model).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: ByteConvNet, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, preserving all columns."""
    return spread(docs).filter(_score(docs, model) >= threshold)
