"""Jobs that compute statistics for threshold tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.operators import calibration
from roadworthy.sources.store import open_dataset


def sync_delta_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sync deltas across all sensors with those for camera and lidar only."""
    return calibration.sync_delta_profile(open_dataset(spark, data_dir).sensor_data)


def approx_sync_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of sync deltas across the whole fleet."""
    return calibration.sync_quantiles(open_dataset(spark, data_dir).sensor_data)


def sync_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rates and alignment scores for sync thresholds from 10 to 120 ms."""
    dataset = open_dataset(spark, data_dir)
    return calibration.sync_threshold_sweep(dataset.samples, dataset.sensor_data)


def clipped_sync_threshold(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Derive a sync threshold that is robust to clock jumps by sigma-clipping outliers."""
    return calibration.clipped_sync_threshold(
        open_dataset(spark, data_dir).sensor_data, config
    )


def compare_sync_designs(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Compare each scene's scores under the current and retired sync designs."""
    return calibration.compare_sync_designs(open_dataset(spark, data_dir), config)


def approx_lidar_hit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of lidar point counts for each object category."""
    return calibration.lidar_hit_quantiles(open_dataset(spark, data_dir).annotations)


def lidar_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scene's annotation validity at increasing minimum lidar point counts."""
    dataset = open_dataset(spark, data_dir)
    return calibration.lidar_threshold_sweep(dataset.samples, dataset.annotations)
