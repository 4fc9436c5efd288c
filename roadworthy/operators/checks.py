"""Data quality checks for frame completeness, sensor timing and annotation validity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.functions.hits import ANNOTATION_COUNTS, annotation_counts, ghost_ratio
from roadworthy.functions.shapes import alias_columns
from roadworthy.functions.timing import (
    US_PER_MS,
    US_PER_SECOND,
    has_modality,
    time_span_us,
)
from roadworthy.operators.rollup import get_samples_with_scene
from roadworthy.toolkit.joins import lookup_join


def filter_by_modality(
    sensor_data: DataFrame, modalities: Sequence[str] | None
) -> DataFrame:
    """Filter sensor records to the given modalities by exact match. ``None`` keeps all records."""
    return sensor_data.where(has_modality(modalities))


def sample_scene_mapping(samples: DataFrame) -> DataFrame:
    """Return each sample's ``sample_token`` and nullable ``scene_token``."""
    return samples.select(F.col("token").alias("sample_token"), "scene_token")


def with_scene_token(facts: DataFrame, samples: DataFrame) -> DataFrame:
    """Add ``scene_token`` to sensor records or annotations, dropping rows with no matching sample."""
    joined = lookup_join(facts, sample_scene_mapping(samples), ["sample_token"])
    return joined.select(*facts.columns, "scene_token")


def declared_sample_counts(scenes: DataFrame) -> DataFrame:
    """Return ``scene_token`` and ``nbr_samples`` from each scene header."""
    return scenes.select(F.col("token").alias("scene_token"), "nbr_samples")


def join_scenes_to_samples(scenes: DataFrame, samples: DataFrame) -> DataFrame:
    """Inner join samples to their scene headers, dropping unmatched rows from both tables."""
    return lookup_join(
        get_samples_with_scene(samples), declared_sample_counts(scenes), ["scene_token"]
    ).select(
        "scene_token",
        "nbr_samples",
        "sample_token",
        F.col("sample_time").alias("timestamp"),
    )


def frame_completeness(
    scenes: DataFrame, samples: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Return each scene's declared sample count and the count expected from its duration.

    Only scenes with a header and at least one sample are included. The declared count is not
    validated here; ``integrity.audit_scene_headers`` compares it with the actual row count.
    """
    seconds = time_span_us(F.col("timestamp")) / US_PER_SECOND
    durations = samples.groupBy("scene_token").agg(seconds.alias("duration_seconds"))
    return durations.join(declared_sample_counts(scenes), "scene_token").select(
        "scene_token",
        F.col("nbr_samples").alias("actual_samples"),
        (F.col("duration_seconds") * config.capture_hz).alias("expected_samples"),
        "duration_seconds",
    )


def timestamp_alignment(
    sensor_data: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Compute the sync delta per sample token and check it against the threshold.

    Tokens need not exist in the samples table. Records with a null sample token form one group.
    """
    return (
        filter_by_modality(sensor_data, config.sync_modalities)
        .where(F.col("timestamp").isNotNull())
        .groupBy("sample_token")
        .agg((time_span_us(F.col("timestamp")) / US_PER_MS).alias("sync_delta_ms"))
        .withColumn(
            "within_threshold", F.col("sync_delta_ms") <= config.sync_threshold_ms
        )
    )


def alignment_with_scene(alignment: DataFrame, samples: DataFrame) -> DataFrame:
    """Add ``scene_token`` to the alignment results, leaving it null for unmatched samples."""
    return alignment.join(sample_scene_mapping(samples), "sample_token", "left")


def annotation_validity(samples: DataFrame, annotations: DataFrame) -> DataFrame:
    """Count the total, valid and ghost annotations for each annotated scene.

    Annotations with no matching sample are excluded. Samples without a scene form one group.
    """
    return (
        annotations.groupBy("sample_token")
        .agg(*alias_columns(annotation_counts()))
        .join(sample_scene_mapping(samples), "sample_token")
        .groupBy("scene_token")
        .agg(*(F.sum(name).alias(name) for name in ANNOTATION_COUNTS))
        .withColumn("ghost_ratio", ghost_ratio())
    )


def summarise_checks(
    scenes: DataFrame,
    samples: DataFrame,
    completeness: DataFrame,
    alignment: DataFrame,
    validity: DataFrame,
) -> DataFrame:
    """Join the results of the three checks for every scene in ``scenes`` or ``samples``."""
    timing_stats = (
        get_samples_with_scene(samples)
        .join(alignment, "sample_token", "left")
        .groupBy("scene_token")
        .agg(
            F.count("sync_delta_ms").alias("checked_samples"),
            F.count_if(~F.col("within_threshold")).alias("out_of_sync_samples"),
            F.max("sync_delta_ms").alias("worst_sync_delta_ms"),
        )
    )
    scene_stats = timing_stats.join(validity.drop("ghost_ratio"), "scene_token", "left")
    return (
        scenes.select(F.col("token").alias("scene_token"))
        .join(completeness.drop("duration_seconds"), "scene_token", "left")
        .join(scene_stats, "scene_token", "full")
        .fillna(0, ["checked_samples", "out_of_sync_samples", *ANNOTATION_COUNTS])
    )
