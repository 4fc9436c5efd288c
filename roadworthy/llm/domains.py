"""Soft domain classification with a naive Bayes model trained on distributed hashed word counts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadworthy.functions.shapes import array_literal
from roadworthy.llm.columns import (
    chunk_by_bytes,
    limit_arrow_batch_size,
    utf8_bytes,
    with_kernel_columns,
)
from roadworthy.llm.words import Words, distinct, hash_words

NUM_BUCKETS = 1 << 14
MAX_DOMAINS = 100


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes log-probabilities for each of ``domains``, followed by a catch-all class."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def classify(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count and posterior probabilities of each text.

        Words violate the model's independence assumption, so log-likelihoods are divided by the
        square root of the word count. This spreads a mixed text's probability over several domains.
        """
        counts, buckets = _hash_words_to_buckets(texts)
        text_indices = np.repeat(np.arange(len(texts)), counts)
        log_likelihoods = [
            np.bincount(text_indices, row[buckets], len(texts))
            for row in self.log_likelihoods
        ]
        scores = (log_likelihoods / np.sqrt(np.maximum(counts, 1))).T + self.log_priors
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return counts, exp_scores / exp_scores.sum(axis=1, keepdims=True)


def train_domain_classifier(
    labelled_df: DataFrame,
    domains: Sequence[str],
    domain_col: str = "domain",
    text_col: str = "text",
) -> DomainClassifier:
    """Train a classifier on labelled texts, collecting only per-bucket word counts to the driver.

    Labels outside ``domains`` map to a catch-all class. Rows with a null label or no words are
    ignored, and a class with no words is never predicted. If no class has any words, every text
    is assigned to the catch-all class.
    """
    if len(domains) > MAX_DOMAINS:
        raise ValueError(f"there may be {MAX_DOMAINS} domains, not {len(domains)}")
    num_classes = len(domains) + 1
    limit_arrow_batch_size(labelled_df.sparkSession)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_classes * NUM_BUCKETS, np.int64)
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"]):
                counts, buckets = _hash_words_to_buckets(
                    batch["text"][chunk].to_pylist()
                )
                flat_indices = (
                    np.repeat(batch["class"][chunk].to_numpy(), counts) * NUM_BUCKETS
                    + buckets
                )
                totals += np.bincount(flat_indices, minlength=len(totals))
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "words": totals[totals > 0]}
        )

    counts_table = (
        labelled_df.where(F.col(domain_col).isNotNull())
        .select(
            class_index(domain_col, domains).alias("class"),
            utf8_bytes(text_col).alias("text"),
        )
        .mapInArrow(count_words, "cell long, words long")
        .groupBy("cell")
        .agg(F.sum("words").alias("words"))
        .toArrow()
    )
    word_counts = np.zeros((num_classes, NUM_BUCKETS))
    word_counts.flat[counts_table["cell"].to_numpy()] = counts_table["words"].to_numpy()
    sizes = word_counts.sum(axis=1) if word_counts.any() else np.eye(num_classes)[-1]
    log_priors = np.log(
        sizes / sizes.sum(), where=sizes > 0, out=np.full(num_classes, -np.inf)
    )
    log_likelihoods = np.log(
        (word_counts + 0.5) / (word_counts + 0.5).sum(axis=1, keepdims=True)
    )
    return DomainClassifier(tuple(domains), log_priors, log_likelihoods)


def with_posteriors(
    docs_df: DataFrame, classifier: DomainClassifier, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``posteriors``, which sum to 1. Texts with no words get the priors."""

    def classify_batch(texts: list[bytes]) -> tuple:
        counts, posteriors = classifier.classify(texts)
        return counts, list(posteriors)

    return with_kernel_columns(
        docs_df, text_col, "n_words long, posteriors array<double>", classify_batch
    )


def class_index(column: str, names: Sequence[str]) -> Column:
    """Return a value's zero-based index in ``names``, or ``len(names)`` if null or not found."""
    position = F.array_position(
        array_literal(names, "string"), F.col(column).cast("string")
    )
    return F.pmod(F.zeroifnull(position) - 1, F.lit(len(names) + 1))


def _hash_words_to_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count of each text and the hash bucket of each word."""
    words = Words.of(texts)
    vocabulary, word_ids = distinct(words.values)
    return words.counts, hash_words(vocabulary, NUM_BUCKETS)[word_ids, 0]
