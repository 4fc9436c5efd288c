"""Rounding and statistics whose results do not depend on how rows are partitioned."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_score(value: Column) -> Column:
    """Round the exact floating-point value to one decimal place, with ties to even.

    72.25 rounds to 72.2, and 72.35, which is stored as slightly less, rounds to 72.3. Uses
    ``format_number`` because Spark's ``round`` and ``bround`` round the decimal string form.
    """
    return F.call_function("format_number", value, F.lit("0.0")).cast("double")


def to_tenths(score: Column) -> Column:
    """Convert a rounded score to whole tenths so that sums are exact and order-independent."""
    return F.rint(score * 10)


def mean_score(score: Column) -> Column:
    """Aggregate rounded scores into an unrounded mean, or null if there are none."""
    return F.try_divide(F.sum(to_tenths(score)) / 10, F.count(score))


def has_variance(value: Column) -> Column:
    """Check whether a group's values differ. Exact, unlike comparing the variance to zero."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Return a group's Pearson correlation, or null if either column has no variance."""
    scale = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_variance(x) & has_variance(y), F.try_divide(F.covar_pop(x, y), scale)
    )


def total(count: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(count), F.lit(0))
