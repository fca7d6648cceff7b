"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. Learned filters are convolved over each chunk's byte embeddings
and max-pooled, and a hidden layer maps the pooled features to a logit. A text's logit is the mean over its chunks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from salesgap.llm.arrays import from_binary, lengths_to_offsets, concat_ranges

CHUNK_BYTES = 128
FILTER_BYTES = 4
# Adjacent chunks overlap enough that every window of FILTER_BYTES is fully contained in one of them.
CHUNK_STEP = CHUNK_BYTES - 2 * FILTER_BYTES
# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
PADDING = 0xFF

_EMBEDDING, _FILTERS, _HIDDEN = 6, 32, 24
_CHUNKS_PER_BATCH = 1024
_TEXTS_PER_STEP, _CHUNKS_PER_STEP = 32, 4


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks, one per row, and per-text offsets. The last chunk is aligned to the end of its text."""
    data, offsets = from_binary(texts)
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = 1 - (-last_starts // CHUNK_STEP)
    text_idx = np.repeat(np.arange(len(lengths)), chunk_counts)
    starts = offsets[text_idx] + np.minimum(
        concat_ranges(0, chunk_counts) * CHUNK_STEP, last_starts[text_idx]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    pad_idx = np.flatnonzero(lengths[text_idx] < CHUNK_BYTES)
    chunks[pad_idx] = np.where(
        np.arange(CHUNK_BYTES) < lengths[text_idx[pad_idx], None],
        chunks[pad_idx],
        PADDING,
    )
    return chunks, lengths_to_offsets(chunk_counts)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass
class ByteConvNet:
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, rng: np.random.Generator, prior_logit: float = 0.0
    ) -> ByteConvNet:
        """Initialise a random network with zero output weights, so it predicts ``prior_logit`` for every text."""

        def init_weights(fan_out: int, fan_in: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_out, fan_in)).astype(np.float32)

        return cls(
            embedding=rng.normal(0, 1, (_EMBEDDING, 256)).astype(np.float32),
            filters=init_weights(_FILTERS, FILTER_BYTES * _EMBEDDING),
            filter_bias=np.full(_FILTERS, -2, np.float32),
            hidden=init_weights(_HIDDEN, _FILTERS),
            hidden_bias=np.zeros(_HIDDEN, np.float32),
            output=np.zeros(_HIDDEN, np.float32),
            output_bias=np.full(1, prior_logit, np.float32),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict one probability per text, using all of its chunks."""
        chunks, offsets = chunk_texts(texts)
        logits = np.empty(len(chunks))
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            windows = self._windows(chunks[start : start + _CHUNKS_PER_BATCH])
            pooled = self.filters @ windows[0]
            for window in windows[1:]:
                np.maximum(pooled, self.filters @ window, out=pooled)
            logits[start : start + _CHUNKS_PER_BATCH] = self._head(
                pooled.T + self.filter_bias
            )[1]
        return _sigmoid(np.add.reduceat(logits, offsets[:-1]) / np.diff(offsets))

    def gradient(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> tuple[float, ByteConvNet]:
        """Return the mean cross-entropy loss and its gradient. Every text must have the same number of ``chunks``."""
        chunks_per_text = len(chunks) // len(labels)
        windows = np.ascontiguousarray(self._windows(chunks).transpose(2, 0, 1))
        feature_maps = self.filters @ windows.transpose(0, 2, 1)
        max_positions = feature_maps.argmax(axis=2)
        pooled = (
            np.take_along_axis(feature_maps, max_positions[..., None], 2)[..., 0]
            + self.filter_bias
        )
        hidden, chunk_logits = self._head(pooled)
        logits = chunk_logits.reshape(-1, chunks_per_text).mean(axis=1)

        grad_chunk_logits = np.repeat(_sigmoid(logits) - labels, chunks_per_text) / len(
            chunks
        )
        grad_hidden = np.outer(grad_chunk_logits, self.output) * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden
        # Max pooling passes the gradient only to each filter's argmax window.
        rows = np.arange(len(chunks))[:, None]
        argmax_bytes = chunks[
            rows[..., None], max_positions[..., None] + np.arange(FILTER_BYTES)
        ].ravel()
        grad_embedded = (grad_pooled[..., None] * self.filters).reshape(-1, _EMBEDDING)
        return np.mean(np.logaddexp(0, logits) - labels * logits), ByteConvNet(
            embedding=np.stack(
                [np.bincount(argmax_bytes, weights, 256) for weights in grad_embedded.T]
            ),
            filters=np.einsum("cf,cfw->fw", grad_pooled, windows[rows, max_positions]),
            filter_bias=grad_pooled.sum(axis=0),
            hidden=grad_hidden.T @ pooled,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_chunk_logits @ hidden,
            output_bias=grad_chunk_logits.sum(keepdims=True),
        )

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return sliding windows indexed by (position, filter input, chunk), so each position needs one matmul."""
        embedded = np.empty(
            (CHUNK_BYTES, _EMBEDDING, len(chunks)), self.embedding.dtype
        )
        for position, column in enumerate(np.ascontiguousarray(chunks.T, np.intp)):
            np.take(self.embedding, column, axis=1, out=embedded[position], mode="clip")
        inputs = embedded.reshape(-1, len(chunks))
        return sliding_window_view(inputs, FILTER_BYTES * _EMBEDDING, axis=0)[
            ::_EMBEDDING
        ].transpose(0, 2, 1)

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled @ self.hidden.T + self.hidden_bias, 0)
        return hidden, hidden @ self.output + self.output_bias


def train(
    chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteConvNet:
    """Train all layers with Adam, decaying the learning rate linearly to zero over ``steps``.

    If only one class is present, training is skipped and the model predicts the smoothed class prior.
    """
    rng = np.random.default_rng(seed)
    num_positive = np.count_nonzero(labels)
    num_negative = np.count_nonzero(labels == 0)
    model = ByteConvNet.untrained(rng, np.log((num_positive + 1) / (num_negative + 1)))
    moments = {
        name: np.zeros((2, *weights.shape)) for name, weights in vars(model).items()
    }
    for step in range(1, steps + 1) if num_positive and num_negative else ():
        text_idx = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        chunk_idx = rng.integers(
            offsets[text_idx], offsets[text_idx + 1], (_CHUNKS_PER_STEP, len(text_idx))
        ).T.ravel()
        _, gradient = model.gradient(chunks[chunk_idx], labels[text_idx])
        for name, (first_moment, second_moment) in moments.items():
            first_moment += 0.1 * (getattr(gradient, name) - first_moment)
            second_moment += 0.01 * (getattr(gradient, name) ** 2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            getattr(model, name)[...] -= 0.02 * (1 - step / steps) * direction
    return model
