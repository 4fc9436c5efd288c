"""Statistics for calibrating the sync and lidar thresholds."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadworthy.config import DEFAULT, DIMENSIONS, SYNC_SCOPES, ScoringConfig
from roadworthy.dataset import Dataset
from roadworthy.functions.hits import is_confirmed, is_ghost
from roadworthy.functions.numbers import round_score, total
from roadworthy.functions.scores import (
    readiness_band,
    timing_score,
    validity_score,
    weighted_sum,
)
from roadworthy.functions.shapes import explode_records
from roadworthy.functions.timing import US_PER_MS, mean_ms, sync_span_us
from roadworthy.operators.checks import filter_by_modality
from roadworthy.operators.rollup import (
    get_samples_with_scene,
    roll_up,
    build_additive_facts,
)
from roadworthy.operators.scoring import measure_scenes, build_scoring_facts
from roadworthy.schemas import BIGINT, DOUBLE, INT, STRING, build_schema
from roadworthy.toolkit.frames import create_small_dataframe, union_by_name
from roadworthy.toolkit.scratch import checkpoint

SYNC_CANDIDATES_MS = tuple(range(10, 121, 10))
SYNC_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
LIDAR_CANDIDATES = (1, 2, 5, 10)
LIDAR_PERCENTILES = (10, 25, 50, 75, 90)

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

CLIPPING_STEPS_SCHEMA = build_schema(
    round_no=INT,
    sample_count=BIGINT,
    mean_ms=DOUBLE,
    stddev_ms=DOUBLE,
    threshold_ms=DOUBLE,
    removed_samples=BIGINT,
)


def _spans_by_scope(sensor_data: DataFrame) -> DataFrame:
    """Return ``sample_token``, ``scope`` and ``span`` for both sync scopes in one aggregation."""
    spans = explode_records(
        {"scope": scope, "span": sync_span_us(modalities)}
        for scope, modalities in SYNC_SCOPES.items()
    )
    return sensor_data.groupBy("sample_token").agg(spans).dropna()


def sync_delta_profile(sensor_data: DataFrame) -> DataFrame:
    """Return the min, mean and max sync delta for camera and lidar, and for all sensors."""

    def build_scope_stats(scope: str) -> dict:
        span = F.when(F.col("scope") == scope, F.col("span"))
        return {
            "scope": scope,
            "sample_count": F.count(span),
            "min_delta_ms": F.min(span) / US_PER_MS,
            "mean_delta_ms": mean_ms(span),
            "max_delta_ms": F.max(span) / US_PER_MS,
        }

    return _spans_by_scope(sensor_data).agg(
        explode_records(map(build_scope_stats, SYNC_SCOPES))
    )


def sync_threshold_sweep(
    samples: DataFrame,
    sensor_data: DataFrame,
    candidates_ms: Sequence[int] = SYNC_CANDIDATES_MS,
) -> DataFrame:
    """Compute passing sample counts and timing scores for each scope and candidate threshold."""
    span = F.col("span")
    pass_counts = F.array(*(F.count_if(span <= ms * US_PER_MS) for ms in candidates_ms))
    scene_stats = (
        _spans_by_scope(sensor_data)
        .join(get_samples_with_scene(samples), "sample_token")
        .groupBy("scope", "scene_token")
        .agg(
            F.count("*").alias("samples"),
            mean_ms(span).alias("mean"),
            pass_counts.alias("passing"),
        )
    )
    all_scopes = create_small_dataframe(
        samples.sparkSession, zip(SYNC_SCOPES), build_schema(scope=STRING)
    )
    mean = F.col("mean")
    threshold = F.col("threshold_ms")
    return (
        union_by_name([scene_stats, all_scopes])
        .select(
            "*", F.posexplode(F.lit(list(candidates_ms))).alias("index", "threshold_ms")
        )
        .groupBy("scope", threshold)
        .agg(
            total("samples").alias("sample_count"),
            total(F.col("passing")[F.col("index")]).alias("samples_within"),
            F.count(mean).alias("scene_count"),
            F.avg(F.when(mean.isNotNull(), timing_score(mean, threshold))).alias(
                "mean_d3"
            ),
            F.count_if(mean >= threshold).alias("zero_scenes"),
        )
    )


def _quantile_rows(
    df: DataFrame,
    group_col: str,
    value_col: str,
    count_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return approximate percentiles of ``value_col``, one row per group and percentile.

    ``count_col`` names the output column that holds the group size.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    group_stats = df.groupBy(group_col).agg(
        F.count("*").alias(count_col),
        F.percentile_approx(value_col, fractions, QUANTILE_ACCURACY).alias(value_col),
    )
    quantiles = explode_records(
        {
            "percent": percentile,
            count_col: F.col(count_col),
            value_col: F.col(value_col)[index],
        }
        for index, percentile in enumerate(percentiles)
    )
    return group_stats.select(group_col, quantiles)


def sync_quantiles(
    sensor_data: DataFrame, percentiles: Sequence[int] = SYNC_PERCENTILES
) -> DataFrame:
    """Return approximate quantiles of the sync delta for each scope."""
    deltas = _spans_by_scope(sensor_data).withColumn(
        "delta_ms", F.col("span") / US_PER_MS
    )
    return _quantile_rows(deltas, "scope", "delta_ms", "sample_count", percentiles)


def lidar_hit_quantiles(
    annotations: DataFrame, percentiles: Sequence[int] = LIDAR_PERCENTILES
) -> DataFrame:
    """Return approximate lidar hit count quantiles per category, ignoring null or negative counts."""
    hits = F.col("num_lidar_pts")
    valid_hits = annotations.where(hits >= 0).select(
        "category_name", hits.alias("lidar_points")
    )
    return _quantile_rows(
        valid_hits, "category_name", "lidar_points", "annotation_count", percentiles
    )


def lidar_threshold_sweep(
    samples: DataFrame,
    annotations: DataFrame,
    candidates: Sequence[int] = LIDAR_CANDIDATES,
) -> DataFrame:
    """Compute each scene's validity score for each candidate minimum lidar hit count."""
    counts = {"total": F.count("*"), "ghosts": F.count_if(is_ghost())}
    counts |= {
        f"valid_{min_points}": F.count_if(is_confirmed(min_points))
        for min_points in candidates
    }

    def build_threshold_stats(min_points: int) -> dict:
        valid_count = F.col(f"valid_{min_points}")
        return {
            "min_lidar_points": min_points,
            "total_annotations": F.col("total"),
            "valid_annotations": valid_count,
            "d4_annotation_validity": validity_score(
                F.col("total"), valid_count, F.col("ghosts")
            ),
        }

    return (
        roll_up(samples, build_additive_facts(annotations, counts))
        .where(F.col("total") > 0)
        .select("scene_token", explode_records(map(build_threshold_stats, candidates)))
    )


def compare_sync_designs(
    tables: Dataset,
    config: ScoringConfig = DEFAULT,
    retired_modalities: Sequence[str] | None = None,
    retired_threshold_ms: float = 50,
) -> DataFrame:
    """Compute each scene's timing score, DRS and band under the current and retired sync designs.

    The retired design defaults to the original one: all sensors with a 50 ms threshold.
    """
    sensor_facts, annotation_facts = build_scoring_facts(tables, config)
    sensor_facts = sensor_facts.also(
        per_sample={"retired_span": sync_span_us(retired_modalities)},
        per_scene={
            "retired": timing_score(
                mean_ms(F.col("retired_span")), retired_threshold_ms
            )
        },
    )
    timing_dimension = "d3_timestamp_alignment"
    designs = {"current": timing_dimension, "retired": "retired"}

    def compute_drs(timing_column: str) -> Column:
        columns = [
            timing_column if name == timing_dimension else name for name in DIMENSIONS
        ]
        return round_score(weighted_sum(columns, config.weights))

    scored = measure_scenes(tables, config, [sensor_facts, annotation_facts]).select(
        "scene_token",
        *(
            round_score(F.col(column)).alias(f"{design}_d3")
            for design, column in designs.items()
        ),
        *(
            compute_drs(column).alias(f"{design}_drs")
            for design, column in designs.items()
        ),
    )
    return scored.withColumns(
        {
            f"{design}_band": readiness_band(
                F.col(f"{design}_drs"), config.band_cutoffs
            )
            for design in designs
        }
    )


def clipped_sync_threshold(
    sensor_data: DataFrame, config: ScoringConfig = DEFAULT, num_stddevs: int = 3
) -> DataFrame:
    """Derive a sync threshold by sigma clipping; the last row holds the recommended value.

    Each iteration sets the threshold ``num_stddevs`` standard deviations above the mean delta and
    removes the deltas above it, until none are removed. An iteration is one aggregation over the
    span histogram. The sums are exact, so a delta equal to the threshold is always retained.
    """
    histogram = checkpoint(
        filter_by_modality(sensor_data, config.sync_modalities)
        .groupBy("sample_token")
        .agg(sync_span_us(None).alias("span"))
        .dropna()
        .groupBy("span")
        .count()
        .withColumn("span", F.col("span").cast("decimal(20)"))
    )
    steps = []
    count, span_sum, sum_squares = _power_sums(histogram)
    while count:
        scaled_variance = count * sum_squares - span_sum**2
        max_span = (span_sum + math.isqrt(num_stddevs**2 * scaled_variance)) // count
        mean = span_sum / count / US_PER_MS
        stddev = math.sqrt(scaled_variance) / count / US_PER_MS
        retained_count, span_sum, sum_squares = _power_sums(
            histogram.where(f"span <= {max_span}")
        )
        threshold = mean + num_stddevs * stddev
        steps.append(
            (len(steps) + 1, count, mean, stddev, threshold, count - retained_count)
        )
        if retained_count == count:
            break
        count = retained_count
    return create_small_dataframe(
        sensor_data.sparkSession, steps, CLIPPING_STEPS_SCHEMA
    )


def _power_sums(histogram: DataFrame) -> tuple[int, int, int]:
    """Return the count, sum and sum of squares of the spans.

    Squaring a span from a faulty clock can overflow even a decimal, so each span is split into
    its high and low 32 bits.
    """
    base = 1 << 32
    high = F.call_function("div", F.col("span"), F.lit(base))
    low = (F.col("span") % base).cast("long")
    weight = F.col("count").cast("decimal(38)")
    terms = {
        "spans": weight,
        "high": weight * high,
        "low": weight * low,
        "high_high": weight * high * high,
        "high_low": weight * high * low,
        "low_low": weight * low * low,
    }
    sums = dict(
        zip(terms, map(int, histogram.agg(*map(total, terms.values())).first()))
    )
    return (
        sums["spans"],
        sums["high"] * base + sums["low"],
        sums["high_high"] * base**2 + 2 * sums["high_low"] * base + sums["low_low"],
    )
