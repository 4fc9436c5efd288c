"""Shared training utilities: label preparation, size-limited sampling and the optimiser."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadworthy.llm.columns import hash_to_unit_interval, utf8_bytes
from roadworthy.toolkit.frames import union_by_name
from roadworthy.toolkit.scratch import scratch_space

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingSettings:
    """Sample size limits and hyperparameters for training a network.

    The sample has at most ``max_rows`` untruncated labelled texts and ``max_bytes`` in total, with
    half of each limit reserved for each class. Only this sample is collected to the driver.
    """

    max_rows: int
    max_bytes: int
    steps: int
    batch_size: int = 32
    learning_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class TrainingSample:
    """Deduplicated labelled texts and the row count per class before sampling."""

    texts: list[bytes]
    labels: np.ndarray
    population: Counter[int]

    @property
    def prior_log_odds(self) -> float:
        """The log-odds of label 1 among all labelled rows, with Laplace smoothing."""
        return math.log((self.population[1] + 1) / (self.population[0] + 1))

    def batches(
        self, settings: TrainingSettings
    ) -> Iterator[tuple[list[list[bytes]], float]]:
        """Yield a class-balanced batch and a decaying learning rate for each training step.

        Yields nothing unless both classes are present. A network trained on these batches assumes
        equal class priors; add ``prior_log_odds`` to its logits.
        """
        rng = np.random.default_rng(settings.seed)
        class_indices = [np.flatnonzero(self.labels == label) for label in (0, 1)]
        for step in range(settings.steps if all(map(len, class_indices)) else 0):
            batch_indices = (
                rng.choice(indices, settings.batch_size // 2)
                for indices in class_indices
            )
            learning_rate = settings.learning_rate * min(
                1.0, 2 * (1 - step / settings.steps)
            )
            yield [
                [self.texts[i] for i in indices] for indices in batch_indices
            ], learning_rate


def build_labels(negatives: list[bytes], positives: list[bytes]) -> np.ndarray:
    """Return the 0/1 labels for ``negatives`` followed by ``positives``."""
    return np.repeat([0, 1], [len(negatives), len(positives)])


def is_held_out(doc_id: str, n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id, cast to string, maps to ``fold``. False for null ids."""
    return (F.crc32(F.col(doc_id).cast("string")) % n_folds).eqNullSafe(fold)


def get_unambiguous_labels(labels: DataFrame, label: str, doc_id: str) -> DataFrame:
    """Return one (``id``, ``label``) row for each id that is labelled 0 or 1, but not both."""
    return (
        labels.select(
            F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")
        )
        .where(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
        .dropna()
    )


def sample_by_hash(
    df: DataFrame, sample_size: int, total_rows: int, key: str
) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest key hashes. Keys must be unique.

    Rows are prefiltered using ``total_rows``, or every task would send a full sample to be merged.
    """
    return (
        df.where(hash_to_unit_interval(key) * total_rows < 2 * sample_size + 20)
        .orderBy(hash_to_unit_interval(key))
        .limit(sample_size)
    )


def draw_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings,
    doc_id: str,
    text: str,
) -> TrainingSample:
    """Hash-sample documents labelled by ``get_unambiguous_labels``, independent of row order."""
    docs = docs.select(F.col(doc_id).alias("id"), utf8_bytes(text).alias("text"))
    with scratch_space(docs.sparkSession) as scratch:
        labels = scratch.stage(
            labels.join(docs.select("id").distinct(), "id", "left_semi")
        )
        class_counts = Counter(dict(labels.groupBy("label").count().collect()))
        sampled_ids = union_by_name(
            sample_by_hash(
                labels.where(F.col("label") == label),
                settings.max_rows // 2,
                class_counts[label],
                "id",
            )
            for label in (0, 1)
        )
        sampled = docs.join(F.broadcast(sampled_ids), "id").withColumn(
            "digest", F.xxhash64("text")
        )
        sampled = scratch.stage(sampled)

        cumulative_bytes = F.sum("bytes").over(
            Window.partitionBy("label").orderBy("digest")
        )
        is_within_limit = F.col("bytes") <= settings.max_bytes // 2
        sizes = sampled.select(
            "label", "digest", F.length("text").alias("bytes")
        ).distinct()
        sizes = sizes.where(is_within_limit).orderBy("digest").limit(settings.max_rows)
        selected_digests = sizes.withColumn("bytes", cumulative_bytes).where(
            is_within_limit
        )
        sampled = sampled.join(
            F.broadcast(selected_digests), ["label", "digest"], "left_semi"
        )
        rows = sorted(sampled.select("digest", "label", "text").distinct().collect())
    return TrainingSample(
        [bytes(row.text) for row in rows],
        np.array([r.label for r in rows]),
        class_counts,
    )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected Adam update to the weights."""
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            first_moment = self._means[name] / (1 - 0.9**self._steps)
            second_moment = self._squares[name] / (1 - 0.999**self._steps)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities in double precision, avoiding overflow."""
    return np.exp(-np.logaddexp(0, -log_odds.astype(np.float64)))
