"""Jobs that measure timing, diversity and radar quality in more detail than the default score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.operators import clocks, diversity, extended, radar
from roadworthy.sources.store import open_dataset


def median_offset_sync(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Compute each scene's residual timing error after subtracting each camera's median offset."""
    dataset = open_dataset(spark, data_dir)
    return clocks.median_offset_sync(dataset.samples, dataset.sensor_data, config)


def clock_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each camera's clock drift rate relative to the lidar, per scene."""
    dataset = open_dataset(spark, data_dir)
    return clocks.fit_clock_drift(dataset.samples, dataset.sensor_data)


def rarity_weighted_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score scene diversity, giving more weight to categories that are rare across the dataset."""
    dataset = open_dataset(spark, data_dir)
    return diversity.rarity_weighted_diversity(
        dataset.samples, dataset.annotations, dataset.raw_category
    )


def approx_distinct_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of objects, samples and scenes per category."""
    dataset = open_dataset(spark, data_dir)
    return diversity.approx_distinct_objects(dataset.samples, dataset.annotations)


def radar_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute radar coverage, timing and object confirmation metrics per scene."""
    dataset = open_dataset(spark, data_dir)
    return radar.compute_radar_quality(
        dataset.samples, dataset.sensor_data, dataset.annotations
    )


def extended_readiness_score(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Rescore scenes with corrected timing, rarity-weighted diversity and a radar dimension."""
    dataset = open_dataset(spark, data_dir)
    return extended.extended_scores(dataset, dataset.raw_category, config)
