"""Readiness score formulas.

The order of operations matters: scores are rounded afterwards, so a last-bit floating-point
difference can change a score on a rounding boundary. A dimension with a null input scores 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadworthy.config import BANDS
from roadworthy.functions.numbers import total
from roadworthy.functions.shapes import alias_columns


def _capped_percentage(numerator: Column, denominator: Column) -> Column:
    # least() skips nulls, so without the guard an undefined ratio would score a perfect 100.
    is_defined = numerator.isNotNull() & (denominator > 0)
    return F.when(
        is_defined, F.least(numerator / denominator * 100, F.lit(100.0))
    ).otherwise(0.0)


def coverage_score(channel_count: Column, expected_channels: int) -> Column:
    """Return the percentage of expected channels present. Exceeds 100 with extra channels."""
    return F.coalesce(channel_count / expected_channels * 100, F.lit(0.0))


def completeness_score(sample_count: Column, expected_samples: Column) -> Column:
    """Return samples as a percentage of those expected for the scene duration, capped at 100."""
    return _capped_percentage(sample_count, expected_samples)


def timing_score(delta_ms: Column, threshold_ms: Column | float) -> Column:
    """Return 100 for simultaneous captures, decreasing linearly to 0 at the threshold."""
    return F.greatest(F.lit(0.0), 1 - delta_ms / threshold_ms) * 100


def validity_score(n_total: Column, n_valid: Column, n_ghost: Column) -> Column:
    """Return the percentage of valid annotations, further penalized by the ghost ratio."""
    return F.when(
        n_total > 0, n_valid / n_total * (1 - n_ghost / n_total) * 100
    ).otherwise(0.0)


def diversity_score(category_count: Column, total_categories: int) -> Column:
    """Return the percentage of categories present, capped at 100."""
    return _capped_percentage(category_count, F.lit(total_categories))


def weighted_sum(columns: Sequence[str], weights: Sequence[float]) -> Column:
    """Return the weighted sum of score columns, added from left to right."""
    terms = zip(columns, weights, strict=True)
    return reduce(add, (F.col(name) * weight for name, weight in terms))


def readiness_band(score: Column, cutoffs: Sequence[float]) -> Column:
    """Return the highest band whose cutoff the score meets."""
    band_cases = [F.when(score >= cutoff, band) for band, cutoff in zip(BANDS, cutoffs)]
    return F.coalesce(*band_cases, F.lit(BANDS[-1]))


def band_counts(
    score: Column, cutoffs: Sequence[float], weight: Column | int = 1
) -> list[Column]:
    """Build aggregates that count non-null scores per band, aliased like ``needs_repair``.

    ``weight`` is the number of occurrences each row represents, for pre-aggregated input.
    """
    band = F.when(score.isNotNull(), readiness_band(score, cutoffs))
    counts = {
        name.lower().replace(" ", "_"): total(F.when(band == name, weight))
        for name in BANDS
    }
    return alias_columns(counts)
