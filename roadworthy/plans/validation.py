"""Jobs that run data quality checks on the stored tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.operators import checks
from roadworthy.sources.published import publish
from roadworthy.sources.store import open_dataset


def validate_store(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the three checks, publish their results in ``out_dir`` and summarise them per scene."""
    dataset = open_dataset(spark, data_dir)
    results = {
        "check_frame_completeness": checks.frame_completeness(
            dataset.scenes, dataset.samples, config
        ),
        "check_timestamp_alignment": checks.timestamp_alignment(
            dataset.sensor_data, config
        ),
        "check_annotation_validity": checks.annotation_validity(
            dataset.samples, dataset.annotations
        ),
    }
    published = publish(spark, out_dir, results)
    return checks.summarise_checks(
        dataset.scenes, dataset.samples, *(published[name] for name in results)
    )


def check_frame_completeness(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Compare each scene's declared sample count with the count expected from its duration."""
    dataset = open_dataset(spark, data_dir)
    return checks.frame_completeness(dataset.scenes, dataset.samples, config)


def check_timestamp_alignment(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Check each sample's camera and lidar sync delta against the threshold."""
    return checks.timestamp_alignment(open_dataset(spark, data_dir).sensor_data, config)


def sync_all_sensors(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Check each sample's sync delta across all sensors, including radar."""
    return check_timestamp_alignment(
        spark, data_dir, replace(config, sync_modalities=None)
    )


def check_annotation_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, valid and ghost (no lidar or radar points) annotations per scene."""
    dataset = open_dataset(spark, data_dir)
    return checks.annotation_validity(dataset.samples, dataset.annotations)


def modality_filter(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Filter sensor records to the modalities used by the timestamp alignment check."""
    return checks.filter_by_modality(
        open_dataset(spark, data_dir).sensor_data, config.sync_modalities
    )


def scene_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample that has a matching scene, with that scene's declared sample count."""
    dataset = open_dataset(spark, data_dir)
    return checks.join_scenes_to_samples(dataset.scenes, dataset.samples)


def attach_scene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor record that has a matching sample, with its scene token."""
    dataset = open_dataset(spark, data_dir)
    return checks.with_scene_token(dataset.sensor_data, dataset.samples)


def sync_with_scene(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Return timestamp alignment results with the scene token (null for unmatched samples)."""
    dataset = open_dataset(spark, data_dir)
    alignment_df = checks.timestamp_alignment(dataset.sensor_data, config)
    return checks.alignment_with_scene(alignment_df, dataset.samples)
