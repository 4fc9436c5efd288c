"""The five quality dimensions and the readiness score that combines them.

Each dimension can be computed separately, unrounded and with its underlying counts.
``score_scenes`` computes all five in one aggregation per fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadworthy.config import DEFAULT, DIMENSIONS, SCORES, ScoringConfig
from roadworthy.dataset import Dataset
from roadworthy.functions import scores
from roadworthy.functions.hits import ANNOTATION_COUNTS, annotation_counts
from roadworthy.functions.numbers import round_score
from roadworthy.functions.timing import (
    US_PER_MS,
    US_PER_SECOND,
    mean_ms,
    time_span_us,
    sync_span_us,
)
from roadworthy.operators import checks
from roadworthy.operators.rollup import FactSpec, roll_up, build_additive_facts
from roadworthy.session import run_concurrently


def build_capture_facts(sensor_data: DataFrame, config: ScoringConfig) -> FactSpec:
    """Build the spec for ``sensor_records``, ``checked_samples`` and ``mean_sync_delta_ms``."""
    return FactSpec(
        sensor_data,
        per_sample={
            "records": F.count("*"),
            "span": sync_span_us(config.sync_modalities),
        },
        per_scene={
            "sensor_records": F.sum("records"),
            "checked_samples": F.count("span"),
            "mean_sync_delta_ms": mean_ms(F.col("span")),
        },
    )


def _build_capture_facts_with_channels(
    sensor_data: DataFrame, config: ScoringConfig
) -> FactSpec:
    return build_capture_facts(sensor_data, config).counting_distinct(
        "channel", "channels_present"
    )


def _build_annotation_facts_with_categories(annotations: DataFrame) -> FactSpec:
    annotation_facts = build_additive_facts(annotations, annotation_counts())
    return annotation_facts.counting_distinct("category_name", "distinct_categories")


def _coverage_score(config: ScoringConfig) -> Column:
    score = scores.coverage_score(F.col("channels_present"), config.expected_channels)
    return score.alias("d1_sensor_coverage")


def _completeness_score(count_column: str) -> Column:
    score = scores.completeness_score(F.col(count_column), F.col("expected_samples"))
    return score.alias("d2_frame_completeness")


def _alignment_score(config: ScoringConfig) -> Column:
    score = scores.timing_score(F.col("mean_sync_delta_ms"), config.sync_threshold_ms)
    return score.alias("d3_timestamp_alignment")


def _validity_score() -> Column:
    return scores.validity_score(*map(F.col, ANNOTATION_COUNTS)).alias(
        "d4_annotation_validity"
    )


def _diversity_score(config: ScoringConfig) -> Column:
    score = scores.diversity_score(
        F.col("distinct_categories"), config.total_categories
    )
    return score.alias("d5_scene_diversity")


def score_sensor_coverage(
    samples: DataFrame, sensor_data: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Score each scene that has sensor records by its number of distinct channels."""
    return (
        roll_up(samples, _build_capture_facts_with_channels(sensor_data, config))
        .where(F.col("sensor_records") > 0)
        .select("scene_token", "channels_present", _coverage_score(config))
    )


def score_frame_completeness(
    scenes: DataFrame, samples: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Score each scene that has a header and samples by declared versus expected sample count."""
    frame_counts = checks.frame_completeness(scenes, samples, config)
    return frame_counts.select("scene_token", _completeness_score("actual_samples"))


def score_timestamp_alignment(
    samples: DataFrame, sensor_data: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Score each scene that has timestamped captures by the mean sync delta of its samples."""
    return (
        roll_up(samples, build_capture_facts(sensor_data, config))
        .where(F.col("checked_samples") > 0)
        .select(
            "scene_token",
            "checked_samples",
            "mean_sync_delta_ms",
            _alignment_score(config),
        )
    )


def score_timestamp_alignment_per_sample(
    samples: DataFrame, sensor_data: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Return each scene's mean per-sample alignment score alongside the default score.

    Scoring before averaging limits the effect of a clock jump to one sample, not the whole scene.
    """
    # Flooring a sample's score at 0 is equivalent to capping its span at the threshold.
    threshold_us = config.sync_threshold_ms * US_PER_MS
    capped_span = F.when(F.col("span") > threshold_us, threshold_us).otherwise(
        F.col("span")
    )
    capture_facts = build_capture_facts(sensor_data, config).also(
        per_scene={"limited_ms": mean_ms(capped_span)}
    )
    per_sample_score = scores.timing_score(
        F.col("limited_ms"), config.sync_threshold_ms
    )
    return (
        roll_up(samples, capture_facts)
        .where(F.col("checked_samples") > 0)
        .withColumn("d3_per_sample", per_sample_score)
        .select(
            "scene_token", "checked_samples", "d3_per_sample", _alignment_score(config)
        )
    )


def score_annotation_validity(samples: DataFrame, annotations: DataFrame) -> DataFrame:
    """Score each scene that has annotations by its valid and ghost annotation counts."""
    return (
        roll_up(samples, build_additive_facts(annotations, annotation_counts()))
        .where(F.col("total_annotations") > 0)
        .select("scene_token", _validity_score())
    )


def score_scene_diversity(
    samples: DataFrame, annotations: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Score each scene that has annotations by distinct categories, including ghost annotations."""
    return (
        roll_up(samples, _build_annotation_facts_with_categories(annotations))
        .where(F.col("total_annotations") > 0)
        .select("scene_token", "distinct_categories", _diversity_score(config))
    )


def merge_dimensions(coverage: DataFrame, *other_dimensions: DataFrame) -> DataFrame:
    """Join five separately computed dimensions, for example to substitute one of them.

    The result has the scenes in ``coverage``. A dimension with no row for a scene scores 0.
    """
    merged = coverage
    for dimension in other_dimensions:
        merged = merged.join(dimension, "scene_token", "left")
    return merged.select("scene_token", *DIMENSIONS).fillna(0.0)


def build_scoring_facts(tables: Dataset, config: ScoringConfig) -> list[FactSpec]:
    """Build the sensor record and annotation fact specs that the five dimensions require."""
    return run_concurrently(
        tables.samples.sparkSession,
        lambda: _build_capture_facts_with_channels(tables.sensor_data, config),
        lambda: _build_annotation_facts_with_categories(tables.annotations),
    )


def measure_scenes(
    tables: Dataset,
    config: ScoringConfig = DEFAULT,
    facts: Sequence[FactSpec] | None = None,
) -> DataFrame:
    """Compute the five unrounded dimensions and their input metrics per scene with a sensor record.

    ``facts`` can extend the specs from ``build_scoring_facts`` to add metrics to the same scan.
    """
    scene_metrics = roll_up(
        tables.samples,
        *(facts or build_scoring_facts(tables, config)),
        started=F.min("sample_time"),
        duration_us=time_span_us(F.col("sample_time")),
    )
    declared_counts = checks.declared_sample_counts(tables.scenes)
    return with_dimensions(
        scene_metrics.join(declared_counts, "scene_token", "left"), config
    )


def with_dimensions(
    scene_metrics: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Filter to scenes that have a sensor record and add their unrounded dimension scores."""
    return (
        scene_metrics.where(F.col("sensor_records") > 0)
        .withColumn(
            "expected_samples", F.col("duration_us") / US_PER_SECOND * config.capture_hz
        )
        .select(
            "*",
            _coverage_score(config),
            _completeness_score("nbr_samples"),
            _alignment_score(config),
            _validity_score(),
            _diversity_score(config),
        )
    )


def combine(dimensions: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Add ``drs_score``, the weighted sum of the unrounded dimensions, then round all six."""
    weighted = dimensions.withColumn(
        "drs_score", scores.weighted_sum(DIMENSIONS, config.weights)
    )
    return weighted.withColumns({name: round_score(F.col(name)) for name in SCORES})


def score_scenes(tables: Dataset, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Build the score table: five dimensions and the data readiness score (DRS) per scene.

    A scene is scored if it has a sensor record, even without a header. A dimension that cannot
    be measured scores 0, and the others are not reweighted.
    """
    return combine(measure_scenes(tables, config), config).select(
        "scene_token", *SCORES
    )
