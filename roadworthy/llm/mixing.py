"""Resample a corpus to target mixture weights, given soft domain assignments.

A document sampled at rate ``r`` contributes ``r * tokens * posterior`` expected tokens to each
domain and ``r * tokens`` to its source. Projected gradient descent on the squared error over all
targets fits one rate per document, starting from 1. Per-source targets, totals and corrections stay
in a DataFrame and only per-domain sums are collected to the driver, so the number of sources is
unbounded. Partial aggregation before the shuffle keeps a dominant source from becoming a hot key.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadworthy.functions.shapes import array_literal
from roadworthy.llm.columns import hash_to_unit_interval
from roadworthy.toolkit.frames import create_small_dataframe
from roadworthy.toolkit.joins import lookup_join
from roadworthy.toolkit.scratch import ScratchDir, checkpoint, scratch_space

log = logging.getLogger(__name__)

# Lower bound on damping: the fit ignores differences between domains smaller than this.
MIN_CONTRAST = 1e-6


@dataclass(frozen=True)
class Mixture:
    """A fitted sampling ``rate``, with per-domain token ``targets`` and ``expected`` counts.

    Rates are not materialized. A document's rate is computed from its posteriors by replaying the
    optimization ``steps``. If sources are weighted, this also needs the row of ``sources`` for the
    document's ``source``, which ``with_sampling_rates`` joins in.
    """

    rate: Column
    steps: int
    targets: np.ndarray
    expected: np.ndarray
    source: Column
    sources: DataFrame | None


def tempered_weights(
    docs: DataFrame, power: float = 0.5, source: str = "source", tokens: str = "n_words"
) -> DataFrame:
    """Return a smoothed ``weight`` for each ``source``: its token count raised to ``power``."""
    weights = docs.groupBy(F.col(source).cast("string")).agg(F.sum(tokens) ** power)
    return weights.toDF("source", "weight").dropna()


def fit_mixture(
    docs: DataFrame,
    weights: Mapping[str, float],
    source_weights: DataFrame | Mapping[str, float] | None = None,
    source: str = "source",
    tokens: str = "n_words",
    total_tokens: float | None = None,
    max_rate: float = np.inf,
    tolerance: float = 1e-4,
    max_steps: int = 50,
) -> Mixture:
    """Fit non-negative sampling rates so that the token distribution matches the weights.

    ``docs`` needs ``posteriors`` for the domains in ``weights``, in order, then one for all other
    domains. It is scanned at every step, so drop the text column and checkpoint it first. A
    ``source_weights`` DataFrame has the columns ``source`` and ``weight``. ``total_tokens`` is the
    size of the mixture and defaults to the corpus size. Unweighted domains, and unweighted or null
    sources, keep their combined share. The weight of a domain or source with no tokens is
    redistributed among the other weighted ones.

    The fit converges when every target's relative error, or the relative change in squared error,
    is within ``tolerance``. Infeasible targets, such as conflicting ones, get a least-squares
    approximation and a warning. Rates have no upper bound unless ``max_rate`` is set. Rows with
    null tokens or posteriors are ignored. A document with 0 tokens keeps a rate of 1, since no
    target constrains it; if the corpus has no tokens, all documents do.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError(f"weights must not be negative: {weights}")
    by_source = isinstance(source_weights, DataFrame) or bool(source_weights)
    source_key = (F.col(source) if by_source else F.lit(None)).cast("string")
    doc_stats = docs.select(
        source_key.alias("_source"), F.col(tokens).alias("tokens"), "posteriors"
    )
    doc_stats = doc_stats.dropna(subset=["tokens", "posteriors"])
    # Unweighted sources are fitted together, as one extra class after the domains.
    is_unweighted = F.col("_target").isNull() if by_source else F.lit(False)
    shares = F.array_append("posteriors", is_unweighted.cast("double"))
    num_classes = len(weights) + 2

    def build_rate_column(steps: list[dict], tokens_col: str) -> Column:
        rate = _rate_after_steps(steps, shares, by_source, max_rate)
        return F.when(F.col(tokens_col) == 0, min(1.0, max_rate)).otherwise(rate)

    with scratch_space(docs.sparkSession) as scratch:

        def compute_state(steps: list[dict], sources: DataFrame) -> _MixtureState:
            sampled_tokens = build_rate_column(steps, "tokens") * F.col("tokens")
            rows = lookup_join(doc_stats, sources, ["_source"], "left", measure=True)
            rows = rows.withColumns({"used": sampled_tokens, "shares": shares})
            class_totals = F.array(*_totals(F.col("used"), num_classes)).alias("shares")
            source_totals = rows.groupBy(*sources.columns).agg(
                F.sum("used").alias("used"), class_totals
            )
            return _MixtureState(
                steps, sources, rows, scratch.stage(source_totals), num_classes
            )

        state = compute_state(
            [],
            _compute_source_targets(doc_stats, source_weights, total_tokens, scratch),
        )
        baseline = state.expected
        scale_factor = (
            1 if total_tokens is None else total_tokens / max(baseline[:-1].sum(), 1)
        )
        targets = (
            np.append(_compute_class_targets(baseline[:-1], weights), baseline[-1])
            * scale_factor
        )
        scales = np.maximum(np.where(targets > 0, targets, baseline), 1)

        # A step that does not reduce the loss is rejected and retried with more damping.
        damping, loss_change = MIN_CONTRAST, np.inf
        loss, max_error = state.misses(targets, scales)
        while min(max_error, loss_change) > tolerance and len(state.steps) < max_steps:
            trial = compute_state(*state.stepped(targets, scales, damping))
            trial_loss, trial_max_error = trial.misses(targets, scales)
            loss_change = abs(trial_loss / loss - 1)
            if trial_loss < loss:
                state, loss, max_error = trial, trial_loss, trial_max_error
                damping = max(damping / 10, MIN_CONTRAST)
            else:
                damping *= 100
        sources = checkpoint(state.sources) if by_source else None

    targets = targets[:-1]
    expected = state.expected[:-1]
    if max_error > 10 * tolerance:
        message = "a domain or source is %.1f%% off target; domains have %s tokens instead of %s"
        log.warning(message, 100 * max_error, expected.round(), targets.round())
    return Mixture(
        build_rate_column(state.steps, tokens),
        len(state.steps),
        targets,
        expected,
        source_key,
        sources,
    )


def with_sampling_rates(
    docs: DataFrame, mixture: Mixture, doc_id: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each document's sampling ``rate`` and its stochastically rounded number of ``copies``.

    Rounding uses a hash of the ID, so it is deterministic across task retries, and rows with equal
    or null IDs round the same way. Null posteriors give a rate of 1. Empty input yields empty
    output. Existing columns with the output names are overwritten; all others are preserved.
    """
    if mixture.sources is None:
        rates_df = docs.withColumn("rate", mixture.rate)
    else:
        keyed_df = docs.withColumn("_source", mixture.source)
        joined_df = lookup_join(
            keyed_df, mixture.sources, ["_source"], "left", measure=True
        )
        rates_df = joined_df.withColumn("rate", mixture.rate).drop(
            *mixture.sources.columns
        )
    copies = F.floor(F.col("rate") + hash_to_unit_interval(doc_id, F.lit(seed))).cast(
        "int"
    )
    return rates_df.withColumn("copies", copies)


def explode_copies(docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index."""
    sampled_df = docs.where(F.col("copies") > 0)
    return sampled_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


class _MixtureState:
    """Optimizer state after ``steps``: sampled token counts (``used``) per row and per source."""

    def __init__(
        self,
        steps: list[dict],
        sources: DataFrame,
        rows: DataFrame,
        source_totals: DataFrame,
        num_classes: int,
    ) -> None:
        self.steps = steps
        self.sources = sources
        self._rows = rows
        self._sums = source_totals
        rel_error = (F.col("used") - F.col("_target")) / F.col("_scale")
        error_aggs = F.sum(rel_error * rel_error * F.col("_scale")), F.max(
            F.abs(rel_error)
        )
        stats = source_totals.agg(*error_aggs, *_totals(F.lit(1), num_classes)).first()
        self._loss, self._worst, *expected = (value or 0.0 for value in stats)
        self.expected = np.array(expected)

    def misses(self, targets: np.ndarray, scales: np.ndarray) -> tuple[float, float]:
        """Return the squared-error loss and maximum relative error over all classes and sources."""
        rel_error = (self.expected - targets) / scales
        return self._loss + rel_error**2 @ scales, max(
            self._worst, np.abs(rel_error).max()
        )

    def stepped(
        self, targets: np.ndarray, scales: np.ndarray, damping: float
    ) -> tuple[list[dict], DataFrame]:
        """Compute the next step and return the steps and sources with its corrections appended.

        Preconditioning the residuals with the inverse Gram matrix of classes and sources makes 1
        the ideal step size. Sources are disjoint, so they are eliminated from the linear system and
        their corrections are recovered from the class corrections by back-substitution.
        """
        num_classes = len(targets)
        step_index = len(self.steps)
        weighted_sources = self._sums.where(F.col("_target").isNotNull())
        residual = F.col("used") - F.col("_target")
        damped_tokens = F.col("used") + damping * F.col("_scale")
        augmented_df = weighted_sources.withColumn(
            "shares", F.array_append("shares", residual)
        )
        source_terms = _weighted_gram_matrix(
            augmented_df, 1 / damped_tokens, num_classes + 1
        )[:-1]
        schur_complement = (
            _weighted_gram_matrix(self._rows, F.col("used"), num_classes)
            - source_terms[:, :-1]
        )
        preconditioner = np.linalg.pinv(
            schur_complement + damping * np.diag(scales), hermitian=True
        )
        corrections = (
            (preconditioner @ (self.expected - targets - source_terms[:, -1]))
            .round(9)
            .tolist()
        )
        source_correction = (
            residual - _dot(F.col("shares"), array_literal(corrections, "double"))
        ) / damped_tokens
        step = {"number": step_index, "damping": damping, "corrections": corrections}
        sources = weighted_sources.select(
            *self.sources.columns,
            F.round(source_correction, 9).alias(f"_step_{step_index}"),
        )
        return [*self.steps, step], sources


def _compute_class_targets(
    baseline: np.ndarray, domain_weights: Mapping[str, float]
) -> np.ndarray:
    """Return the target token count per class. The last class covers all unweighted domains."""
    weights = np.array([*domain_weights.values(), 0.0]) * (baseline > 0)
    targets = baseline.copy()
    if weights.any():
        targets[:-1] = weights[:-1] / weights.sum() * baseline[:-1].sum()
    return targets


def _compute_source_targets(
    doc_stats: DataFrame,
    weights: DataFrame | Mapping[str, float] | None,
    total_tokens: float | None,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the token ``_target`` and error ``_scale`` of each weighted source that has tokens."""
    if not isinstance(weights, DataFrame):
        schema = StructType.fromDDL("source string, weight double")
        weight_rows = [
            (str(name), float(weight)) for name, weight in (weights or {}).items()
        ]
        weights = create_small_dataframe(doc_stats.sparkSession, weight_rows, schema)
    tokens, weight = F.col("tokens"), F.col("weight")
    weights = weights.select(
        F.col("source").cast("string").alias("_source"), weight.cast("double")
    )
    grouped = doc_stats.unionByName(weights.dropna(), allowMissingColumns=True).groupBy(
        "_source"
    )
    source_totals = scratch.stage(
        grouped.agg(F.sum(tokens).alias("tokens"), F.sum(weight).alias("weight"))
    )
    has_target = weight.isNotNull() & (tokens > 0)
    aggs = (
        F.min(weight),
        F.sum(tokens),
        F.sum(F.when(has_target, tokens)),
        F.sum(F.when(has_target, weight)),
    )
    min_weight, corpus_tokens, targeted_tokens, total_weight = (
        value or 0 for value in source_totals.agg(*aggs).first()
    )
    if min_weight < 0:
        raise ValueError(f"weights must not be negative: a source has {min_weight}")
    scale_factor = 1.0 if total_tokens is None else total_tokens / max(corpus_tokens, 1)
    target = (
        weight / total_weight * targeted_tokens if total_weight else tokens
    ) * scale_factor
    error_scale = F.greatest(F.when(target > 0, target).otherwise(tokens), F.lit(1.0))
    return source_totals.where(has_target).select(
        "_source", target.alias("_target"), error_scale.alias("_scale")
    )


def _totals(weight: Column, num_classes: int) -> list[Column]:
    return [F.sum(weight * F.col("shares")[i]) for i in range(num_classes)]


def _weighted_gram_matrix(
    rows: DataFrame, weight: Column, num_classes: int
) -> np.ndarray:
    """Return the weighted sum of the products of ``shares`` for each pair of classes."""
    weighted_df = rows.select("shares", weight.alias("weight"))
    exploded_df = weighted_df.select(
        "*", F.posexplode("shares").alias("class", "share")
    )
    totals = _totals(F.col("weight") * F.col("share"), num_classes)
    gram = np.zeros((num_classes, num_classes))
    for class_index, *row in (
        exploded_df.where("share != 0").groupBy("class").agg(*totals).collect()
    ):
        gram[class_index] = row
    return gram


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _rate_after_steps(
    steps: list[dict], shares: Column, by_source: bool, max_rate: float
) -> Column:
    source_corrections = F.array(
        *(f"_step_{n}" for n in range(len(steps)) if by_source)
    ).cast("array<double>")
    zero, upper_bound = F.lit(0.0), F.lit(max_rate)

    def apply_step(rate: Column, step: Column) -> Column:
        gradient = _dot(shares, step["corrections"]) + F.coalesce(
            F.get(source_corrections, step["number"]), zero
        )
        # Scale each update by the current rate so that rates near 0 don't slow convergence.
        step_size = F.when(rate > 0, rate).otherwise(
            F.least(step["damping"], F.lit(1.0))
        )
        return F.least(
            F.greatest(F.coalesce(rate - step_size * gradient, rate), zero), upper_bound
        )

    step_type = "struct<number: int, damping: double, corrections: array<double>>"
    return F.aggregate(
        array_literal(steps, step_type), F.least(F.lit(1.0), upper_bound), apply_step
    )
