"""Audit jobs that locate data quality issues that scene-level scores do not pinpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.models import ghost_rate
from roadworthy.operators import chains, channels, ghosts, integrity, timeline
from roadworthy.sources.store import open_dataset


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose foreign key references a missing scene or sample."""
    return integrity.orphan_audit(open_dataset(spark, data_dir))


def missing_dimension_audit(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Find scenes that are unscored or score zero because of missing data, not poor quality."""
    return integrity.audit_missing_dimensions(open_dataset(spark, data_dir), config)


def scene_header_audit(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Check each scene header's sample count and first/last samples against the stored samples."""
    dataset = open_dataset(spark, data_dir)
    return integrity.audit_scene_headers(dataset.scenes, dataset.samples, config)


def sample_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each scene's sample chain from its declared first sample until it ends or breaks."""
    dataset = open_dataset(spark, data_dir)
    return chains.traverse_chains(dataset.scenes, dataset.samples)


def sample_chain_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute connected components from sample links alone to reveal split or merged scenes."""
    return chains.chain_segments(open_dataset(spark, data_dir).samples)


def dropped_frame_gaps(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Find gaps caused by dropped keyframes and count the frames missing from each."""
    return timeline.dropped_frame_gaps(open_dataset(spark, data_dir).samples, config)


def out_of_sync_runs(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Find runs of out-of-sync samples to distinguish persistent faults from transient ones."""
    dataset = open_dataset(spark, data_dir)
    return timeline.find_out_of_sync_runs(dataset.samples, dataset.sensor_data, config)


def misfiled_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor records closer in time to another keyframe in their scene than to their own."""
    dataset = open_dataset(spark, data_dir)
    return timeline.find_misfiled_captures(dataset.samples, dataset.sensor_data)


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's record count with the total sample count."""
    dataset = open_dataset(spark, data_dir)
    return channels.channel_counts(dataset.samples, dataset.sensor_data)


def sample_channel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keyframes with missing or duplicate channels."""
    dataset = open_dataset(spark, data_dir)
    return channels.sample_channel_audit(
        dataset.samples, dataset.sensor_data, dataset.raw_sensor
    )


def channel_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive keyframes with no records for one of the scene's channels."""
    dataset = open_dataset(spark, data_dir)
    return channels.channel_outages(
        dataset.samples, dataset.sensor_data, dataset.raw_sensor
    )


def ghost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ghost annotations by category and visibility level."""
    return ghosts.ghost_breakdown(open_dataset(spark, data_dir).annotations)


def ghost_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish objects never confirmed by a sensor from those undetected for a few frames."""
    dataset = open_dataset(spark, data_dir)
    return ghosts.ghost_tracks(dataset.samples, dataset.annotations)


def ghost_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scene's ghost count with the count predicted from category and visibility."""
    dataset = open_dataset(spark, data_dir)
    return ghost_rate.expected_ghosts(dataset.samples, dataset.annotations)
