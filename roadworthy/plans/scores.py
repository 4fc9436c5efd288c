"""Jobs that score the stored scenes, one dimension at a time or all at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.operators import scoring
from roadworthy.sources.store import open_dataset


def readiness_score(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Score every scene on five dimensions and combine them into its readiness score."""
    return scoring.score_scenes(open_dataset(spark, data_dir), config)


def sensor_coverage(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Score each scene by how many of the expected channels produced any data."""
    dataset = open_dataset(spark, data_dir)
    return scoring.score_sensor_coverage(dataset.samples, dataset.sensor_data, config)


def frame_completeness(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Score each scene's declared sample count against the expected count."""
    dataset = open_dataset(spark, data_dir)
    return scoring.score_frame_completeness(dataset.scenes, dataset.samples, config)


def timestamp_alignment(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Score each scene by its mean sync delta."""
    dataset = open_dataset(spark, data_dir)
    return scoring.score_timestamp_alignment(
        dataset.samples, dataset.sensor_data, config
    )


def timestamp_alignment_per_sample(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Return each scene's mean per-sample alignment score alongside its default alignment score."""
    dataset = open_dataset(spark, data_dir)
    return scoring.score_timestamp_alignment_per_sample(
        dataset.samples, dataset.sensor_data, config
    )


def annotation_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each scene by its ratios of valid and ghost (no lidar or radar points) annotations."""
    dataset = open_dataset(spark, data_dir)
    return scoring.score_annotation_validity(dataset.samples, dataset.annotations)


def scene_diversity(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Score each scene by its number of distinct object categories."""
    dataset = open_dataset(spark, data_dir)
    return scoring.score_scene_diversity(dataset.samples, dataset.annotations, config)


def merge_dimensions(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Compute the five unrounded dimension scores separately and join them by scene."""
    return scoring.merge_dimensions(
        sensor_coverage(spark, data_dir, config),
        frame_completeness(spark, data_dir, config),
        timestamp_alignment(spark, data_dir, config),
        annotation_validity(spark, data_dir),
        scene_diversity(spark, data_dir, config),
    )
