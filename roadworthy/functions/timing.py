"""Arithmetic on microsecond timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_MS = 1_000
US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_DAY = 86_400 * US_PER_SECOND
START_OF_YEAR_10000 = 253_402_300_800 * US_PER_SECOND


def elapsed_us(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end`` as a double.

    Integer subtraction avoids precision loss on large timestamps. The result is a double so that
    corrupt timestamps cannot overflow a difference or a sum of differences.
    """
    overflow_fallback = end.cast("double") - start.cast("double")
    return F.coalesce(F.try_subtract(end, start).cast("double"), overflow_fallback)


def time_span_us(timestamp: Column) -> Column:
    """Return a group's timestamp range in microseconds, or null if it has no timestamps."""
    return elapsed_us(F.min(timestamp), F.max(timestamp))


def has_modality(modalities: Sequence[str] | None) -> Column:
    """Check whether a sensor record has one of ``modalities``. None matches every record."""
    return F.lit(True) if modalities is None else F.col("modality").isin(*modalities)


def sync_span_us(modalities: Sequence[str] | None) -> Column:
    """Return a group's timestamp range over the sensor records that match ``modalities``."""
    return time_span_us(F.when(has_modality(modalities), F.col("timestamp")))


def mean_ms(duration_us: Column) -> Column:
    """Return a group's mean in milliseconds. Sums whole microseconds to be order-independent."""
    return F.try_divide(F.sum(duration_us) / US_PER_MS, F.count(duration_us))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date regardless of session time zone, or null outside years 1970 to 9999."""
    epoch_day = F.call_function("div", timestamp, F.lit(US_PER_DAY)).cast("int")
    return F.when(
        timestamp.between(0, START_OF_YEAR_10000 - 1), F.date_from_unix_date(epoch_day)
    )
