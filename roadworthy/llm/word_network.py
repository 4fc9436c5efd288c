"""A convolutional text classifier over hashed word embeddings (based on Kim, 2014).

Each word and its prefixes are hashed to a few buckets of one embedding table. No vocabulary is
needed, a collision affects only part of a word's vector, and unseen forms of a known word get
similar vectors. Filters of several widths are convolved over the full text and max-pooled. Each
filter's second-highest activation also feeds the logistic output (k-max pooling; Kalchbrenner
et al., 2014), which distinguishes a single ambiguous word from several.

Max pooling only propagates gradients to the selected words, and a few informative words among
thousands are rarely selected by chance. So besides the mean of its learned embeddings, a word's
vector has a static part: each bucket's label *evidence*, computed from the labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from roadworthy.llm.arrays import iter_blocks
from roadworthy.llm.training import (
    Adam,
    TrainingSample,
    TrainingSettings,
    Weights,
    build_labels,
    sigmoid,
)
from roadworthy.llm.words import Words, distinct, hash_words

BUCKETS, LEARNED = 1 << 19, 4
STEM_LENGTHS = (None, None, 4, 6)
WIDTHS, FILTERS_PER_WIDTH = (1, 2, 3), 8
POOLING_TOP_K = 2
# During training, every Nth positive example keeps only its top activation per filter.
SINGLE_PEAK_INTERVAL = 4
EVIDENCE_SCALE, EVIDENCE_SHRINKAGE = 5, 3
# The embedding table is trained with plain SGD, at this multiple of the learning rate.
EMBEDDING_LEARNING_RATE = 50.0
# Weight decay is DECAY_TEXTS / sample size, capped at MAX_DECAY, so small samples don't overfit.
DECAY_TEXTS, MAX_DECAY = 600, 2

_SPAN = max(WIDTHS)
_FILTERS = len(WIDTHS) * FILTERS_PER_WIDTH
# Narrower filters are zero-padded to the maximum width.
_FILTER_MASK = (np.arange(_SPAN) < np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None])[
    :, :, None
]
_FILTER_INDICES = np.arange(_FILTERS)
_WINDOWS_PER_BATCH = 8192


@dataclass(frozen=True)
class HashedTexts:
    """Texts as sliding windows of word ids, with each id's embedding rows. Id 0 is padding."""

    rows: np.ndarray
    windows: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[bytes]) -> HashedTexts:
        """Encode each text as one window per word, then ``POOLING_TOP_K`` padding-only windows."""
        words = Words.of(texts)
        vocabulary, word_ids = distinct(words.values)
        bucket_ids = np.pad(
            hash_words(vocabulary, BUCKETS - 1, STEM_LENGTHS) + 1, [(1, 0), (0, 0)]
        )
        pad_length = _SPAN + POOLING_TOP_K - 1
        padded = np.insert(word_ids + 1, words.bounds[1:].repeat(pad_length), 0)
        windows = sliding_window_view(padded, _SPAN)
        starts = words.bounds[:-1] + pad_length * np.arange(len(texts))
        return cls(
            bucket_ids,
            [
                windows[start : start + n + POOLING_TOP_K]
                for start, n in zip(starts, words.counts)
            ],
        )


@dataclass(frozen=True)
class WordNetwork:
    """Text CNN holding label evidence and learned embeddings (10 MB total), plus layer weights."""

    evidence: np.ndarray
    table: np.ndarray
    weights: Weights

    @classmethod
    def fit(cls, sample: TrainingSample, settings: TrainingSettings) -> WordNetwork:
        """Train the network by minimising cross-entropy on a sample.

        One strong passage must be enough, even if every positive example has several. So some
        positives have all but their top activations replaced with those of a negative example.
        """
        doc_freqs = np.zeros((2, BUCKETS), np.float32)
        for texts, labels in zip(
            *(iter_blocks(values, 64) for values in (sample.texts, sample.labels))
        ):
            hashed = HashedTexts.of(texts)
            for windows, label in zip(hashed.windows, labels):
                doc_freqs[label, hashed.rows[windows[:-POOLING_TOP_K, 0]]] += 1

        embeddings, weights = _init_weights(settings.seed)
        # Leave-one-out evidence: exclude a training text's own counts to match inference.
        own_counts = np.eye(2, dtype=np.float32)[:, :, None]
        class_models = [
            cls(_compute_label_evidence(doc_freqs - counts), embeddings, weights)
            for counts in own_counts
        ]
        optimiser = Adam(weights)
        for texts_by_label, learning_rate in sample.batches(settings):
            bucket_ids = [
                model.strongest(HashedTexts.of(texts))
                for model, texts in zip(class_models, texts_by_label)
            ]
            vectors = [model.embed(ids) for model, ids in zip(class_models, bucket_ids)]
            for negative, positive in (bucket_ids, vectors):
                positive[::SINGLE_PEAK_INTERVAL, 1:] = negative[
                    ::SINGLE_PEAK_INTERVAL, :-1
                ]
            gradients, d_embeddings = class_models[0].gradients(
                np.concatenate(vectors), build_labels(*texts_by_label)
            )
            for name in ("filters", "output"):
                weights[name] *= 1 - learning_rate * min(
                    DECAY_TEXTS / len(sample.texts), MAX_DECAY
                )
            optimiser.step(gradients, learning_rate)
            np.subtract.at(
                embeddings,
                np.concatenate(bucket_ids),
                EMBEDDING_LEARNING_RATE * learning_rate * d_embeddings,
            )
        weights["output_bias"] += sample.prior_log_odds
        return cls(_compute_label_evidence(doc_freqs), embeddings, weights)

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return self.classify(self.embed(self.strongest(HashedTexts.of(texts))))[1]

    def embed(self, bucket_ids: np.ndarray) -> np.ndarray:
        """Look up word vectors, given each word's bucket ids along the last axis."""
        learned = sum(
            self.table.take(ids, axis=0) for ids in np.moveaxis(bucket_ids, -1, 0)
        )
        return np.concatenate(
            [self.evidence.take(bucket_ids), learned / len(STEM_LENGTHS)], axis=-1
        )

    def strongest(self, texts: HashedTexts) -> np.ndarray:
        """Convolve and k-max pool, returning bucket ids for each filter's top windows per text."""
        vectors = self.embed(texts.rows)
        filters = self.weights["filters"].astype(np.float32).reshape(_FILTERS, -1)

        def find_top_k_indices(windows: np.ndarray) -> np.ndarray:
            activations = (
                filters @ vectors.take(windows, axis=0).reshape(len(windows), -1).T
            )
            top_indices = np.empty((POOLING_TOP_K, _FILTERS), np.intp)
            for indices in top_indices:
                activations[
                    _FILTER_INDICES, activations.argmax(axis=1, out=indices)
                ] = -np.inf
            return top_indices

        def select_top_k_windows(windows: np.ndarray) -> np.ndarray:
            if len(windows) > _WINDOWS_PER_BATCH:
                batches = iter_blocks(windows, _WINDOWS_PER_BATCH)
                windows = np.concatenate(
                    [batch[np.unique(find_top_k_indices(batch))] for batch in batches]
                )
            return windows[find_top_k_indices(windows)]

        return texts.rows[np.stack(list(map(select_top_k_windows, texts.windows)))]

    def classify(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each text's features and probability from the vectors of its pooled windows."""
        weights = self.weights
        pooled = np.einsum("tpfwe,fwe->tpf", vectors, weights["filters"])
        features = np.maximum(pooled + weights["filter_bias"], 0)
        log_odds = np.tensordot(features, weights["output"]) + weights["output_bias"]
        return features, sigmoid(log_odds)

    def gradients(
        self, vectors: np.ndarray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return mean cross-entropy gradients for the weights and pooled windows' embeddings."""
        features, probabilities = self.classify(vectors)
        d_output = (probabilities - labels) / len(labels)
        d_pooled = np.multiply.outer(d_output, self.weights["output"]) * (features > 0)
        d_learned = d_pooled[..., None, None] * self.weights["filters"][:, :, -LEARNED:]
        gradients = {
            "filters": np.einsum("tpf,tpfwe->fwe", d_pooled, vectors) * _FILTER_MASK,
            "filter_bias": d_pooled.sum(axis=(0, 1)),
            "output": np.tensordot(d_output, features, 1),
            "output_bias": d_output.sum(keepdims=True),
        }
        return gradients, (d_learned[..., None, :] / len(STEM_LENGTHS)).astype(
            np.float32
        )


def _init_weights(seed: int) -> tuple[np.ndarray, Weights]:
    """Initialise random embeddings and filters, and a zero output layer that predicts 0.5."""
    rng = np.random.default_rng(seed)
    return 0.5 * rng.standard_normal((BUCKETS, LEARNED), np.float32), {
        "filters": rng.normal(0, 0.3, (_FILTERS, _SPAN, len(STEM_LENGTHS) + LEARNED))
        * _FILTER_MASK,
        "filter_bias": np.full(_FILTERS, 0.1),
        "output": np.zeros((POOLING_TOP_K, _FILTERS)),
        "output_bias": np.zeros(1),
    }


def _compute_label_evidence(doc_freqs: np.ndarray) -> np.ndarray:
    """Score how far each bucket's positive rate exceeds the base rate.

    Two standard deviations are subtracted as noise, and rare buckets are shrunk towards zero.
    """
    doc_freqs = np.maximum(doc_freqs, 0)
    bucket_totals = doc_freqs.sum(axis=0)
    expected = bucket_totals * doc_freqs[1].sum() / max(bucket_totals.sum(), 1)
    excess = np.maximum(doc_freqs[1] - expected - 2 * np.sqrt(expected), 0)
    return (EVIDENCE_SCALE * excess / (bucket_totals + EVIDENCE_SHRINKAGE)).astype(
        np.float32
    )
