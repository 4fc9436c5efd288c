"""Document quality classifier based on a byte-level convolutional network.

Each text is split into overlapping chunks. A chunk's bytes are embedded, convolved and max-pooled,
then passed through a hidden layer. The activations are max- and mean-pooled across chunks to give
one probability, so both a single low-quality passage and the share of such passages affect it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from roadworthy.llm.arrays import iter_blocks, sizes_to_offsets, concat_ranges
from roadworthy.llm.columns import with_kernel_columns
from roadworthy.llm.training import (
    Adam,
    TrainingSample,
    TrainingSettings,
    Weights,
    get_unambiguous_labels,
    draw_training_sample,
    build_labels,
    sigmoid,
)

CHUNK, STRIDE = 256, 240
EMBEDDING, WIDTH, FILTERS, HIDDEN = 4, 6, 32, 16
# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
PADDING = b"\xff"

DEFAULT_TRAINING_SETTINGS = TrainingSettings(
    max_rows=6_000, max_bytes=16 * 2**20, steps=500, learning_rate=0.02
)

# Convolution batch size, chosen so that the activations fit in the CPU cache.
_CHUNKS_PER_BATCH = 16
# Approximate minimum length at which an excerpt is still recognizable as low quality.
_MIN_DEFECT_BYTES = 24


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> ByteNetwork:
    """Train the classifier on a sample of documents labeled 1 (high quality) or 0 in ``labels``.

    Null, conflicting and unmatched labels are ignored, and texts are deduplicated. With only one
    class, the model predicts the smoothed positive rate for every text; with no labels, 0.5.
    """
    sample = draw_training_sample(
        docs, get_unambiguous_labels(labels, label, doc_id), settings, doc_id, text
    )
    return ByteNetwork.fit(sample, settings)


def score_quality(
    docs: DataFrame, network: ByteNetwork, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a document is high quality based on its text alone.

    Null text is scored as empty text. Texts are never truncated, and identical texts get identical
    scores. Empty input yields empty output, and an existing ``score`` column is overwritten.
    """
    return with_kernel_columns(
        docs, text, "score double", lambda texts: [network.predict(texts)]
    )


class _Chunks(NamedTuple):
    """Chunked texts: each chunk's bytes and log fill ratio, and each text's chunk offsets."""

    data: np.ndarray
    fill: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> _Chunks:
        lengths = np.array([len(text) for text in texts])
        extra_bytes = np.maximum(lengths - CHUNK, 0)
        chunk_counts = -(-extra_bytes // STRIDE) + 1
        # Shift the last chunk back to align with the end of the text.
        starts = np.minimum(
            concat_ranges(0, chunk_counts) * STRIDE,
            np.repeat(extra_bytes, chunk_counts),
        )
        starts += np.repeat(sizes_to_offsets(extra_bytes + CHUNK)[:-1], chunk_counts)
        buffer = np.frombuffer(
            b"".join([text.ljust(CHUNK, PADDING) for text in texts]), np.uint8
        )
        log_fill_ratio = np.log(np.clip(lengths, 1, CHUNK) / CHUNK).repeat(chunk_counts)
        return cls(
            sliding_window_view(buffer, CHUNK)[starts],
            log_fill_ratio,
            sizes_to_offsets(chunk_counts),
        )


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN whose weights total a few kilobytes."""

    weights: Weights

    @classmethod
    def untrained(cls, seed: int) -> ByteNetwork:
        """Return a randomly initialized network that predicts 0.5 for every text."""
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": rng.normal(0, 1, (EMBEDDING, 256)),
            "filters": rng.normal(
                0, (WIDTH * EMBEDDING) ** -0.5, (WIDTH, EMBEDDING, FILTERS)
            ),
            # With random filters, a chunk's maximum activation is about 2.5.
            "filter_bias": np.full(FILTERS, -2.5),
            "hidden": rng.normal(0, FILTERS**-0.5, (FILTERS + 1, HIDDEN)),
            "hidden_bias": np.zeros(HIDDEN),
            "output": np.zeros(2 * HIDDEN),
            "output_bias": np.zeros(1),
        }
        return cls(weights)

    @classmethod
    def fit(cls, sample: TrainingSample, settings: TrainingSettings) -> ByteNetwork:
        """Train a network by minimizing cross-entropy on ``sample``.

        Like repetitive texts, short texts activate few filters, and they are rare in samples. Each
        batch is therefore augmented with random excerpts so that the model learns no length bias.
        """
        network = cls.untrained(settings.seed)
        rng = np.random.default_rng(settings.seed)
        optimizer = Adam(network.weights)
        for (negatives, positives), learning_rate in sample.batches(settings):
            positives += [_random_excerpt(text, 0, rng) for text in positives[::4]]
            negatives += [
                _random_excerpt(text, _MIN_DEFECT_BYTES, rng) for text in negatives[::8]
            ]
            gradients = network.gradients(
                negatives + positives, build_labels(negatives, positives)
            )
            optimizer.step(gradients, learning_rate)
        network.weights["output_bias"] += sample.prior_log_odds
        return network

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks = _Chunks.of(texts)
        conv_max = np.concatenate(
            [responses.max(axis=0) for responses in self._responses(chunks)]
        )
        return self._combine(chunks, conv_max)[-1]

    def gradients(self, texts: list[bytes], labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy by backpropagation."""
        weights, chunks = self.weights, _Chunks.of(texts)
        conv_max, conv_argmax = map(
            np.concatenate, zip(*map(_max_and_argmax, self._responses(chunks)))
        )
        features, hidden, pooled, probabilities = self._combine(chunks, conv_max)

        chunk_counts = np.diff(chunks.bounds)
        d_output = (probabilities - labels) / len(texts)
        d_max, d_mean = np.split(np.outer(d_output, weights["output"]), 2, axis=1)
        is_max = hidden == pooled[:, :HIDDEN].repeat(chunk_counts, axis=0)
        d_max /= np.add.reduceat(is_max, chunks.bounds[:-1], dtype=np.int64)
        d_mean /= chunk_counts[:, None]
        d_hidden = is_max * d_max.repeat(chunk_counts, axis=0) + d_mean.repeat(
            chunk_counts, axis=0
        )
        d_hidden *= hidden > 0
        d_conv_max = d_hidden @ weights["hidden"][:FILTERS].T

        # Max pooling routes gradients only to the argmax window: sum by filter, offset and byte.
        max_windows = sliding_window_view(chunks.data, WIDTH, axis=1)[
            np.c_[: len(conv_argmax)], conv_argmax
        ]
        bins = np.arange(FILTERS * WIDTH).reshape(FILTERS, WIDTH) * 256 + max_windows
        d_bins = np.bincount(
            bins.ravel(), d_conv_max.repeat(WIDTH), FILTERS * WIDTH * 256
        )
        d_bins = d_bins.reshape(FILTERS, WIDTH, 256)
        return {
            "embedding": np.einsum("fwb,wef->eb", d_bins, weights["filters"]),
            "filters": np.einsum("fwb,eb->wef", d_bins, weights["embedding"]),
            "filter_bias": d_conv_max.sum(axis=0),
            "hidden": features.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": pooled.T @ d_output,
            "output_bias": d_output.sum(keepdims=True),
        }

    def _responses(self, chunks: _Chunks) -> Iterator[np.ndarray]:
        """Yield convolution outputs of shape (position, chunk, filter) for each batch of chunks."""
        embedding = self.weights["embedding"].astype(np.float32)
        filters = self.weights["filters"].astype(np.float32).reshape(-1, FILTERS)
        for batch in iter_blocks(chunks.data, _CHUNKS_PER_BATCH):
            # With chunks on the last axis, each window is a contiguous matrix and needs no copy.
            embedded = (
                embedding.take(batch.T, axis=1).swapaxes(0, 1).reshape(-1, len(batch))
            )
            yield sliding_window_view(embedded, len(filters), axis=0)[
                ::EMBEDDING
            ] @ filters

    def _combine(self, chunks: _Chunks, conv_max: np.ndarray) -> tuple[np.ndarray, ...]:
        """Complete the forward pass from the max-pooled convolution outputs.

        Return per-chunk features and hidden activations, then per-text pooled activations and
        probabilities.
        """
        weights = self.weights
        chunk_offsets = chunks.bounds[:-1]
        features = np.column_stack([conv_max + weights["filter_bias"], chunks.fill])
        hidden = np.maximum(features @ weights["hidden"] + weights["hidden_bias"], 0)
        means = np.add.reduceat(hidden, chunk_offsets) / np.diff(chunks.bounds)[:, None]
        pooled = np.hstack([np.maximum.reduceat(hidden, chunk_offsets), means])
        log_odds = pooled @ weights["output"] + weights["output_bias"]
        return features, hidden, pooled, sigmoid(log_odds)


def _random_excerpt(text: bytes, min_length: int, rng: np.random.Generator) -> bytes:
    """Return a random slice of at most one chunk, biased toward shorter lengths."""
    length = min_length + int((CHUNK - min_length) * rng.random() ** 2)
    start = rng.integers(max(len(text) - length, 0) + 1)
    return text[start : start + length]


def _max_and_argmax(responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the maxima along axis 0 and their indices; much faster than ``argmax(axis=0)``."""
    max_values = responses.max(axis=0)
    positions, flat_indices = np.divmod(
        np.flatnonzero(responses == max_values), max_values.size
    )
    max_indices = np.empty(max_values.shape, np.int64)
    max_indices.flat[flat_indices] = positions
    return max_values, max_indices
