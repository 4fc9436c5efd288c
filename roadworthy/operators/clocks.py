"""Measure camera clock offset and drift relative to the lidar.

A camera is triggered when the lidar sweeps past it, while the lidar timestamp marks the end of the
rotation. Each camera therefore has a constant offset by design, and only the deviation from that
offset is a timing error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.functions.scores import timing_score
from roadworthy.functions.timing import US_PER_MS, US_PER_SECOND, elapsed_us, mean_ms
from roadworthy.operators.checks import filter_by_modality
from roadworthy.operators.rollup import get_samples_with_scene
from roadworthy.toolkit.joins import lookup_join
from roadworthy.toolkit.ordering import (
    count_before,
    count_in_group,
    min_in_group,
    with_running_aggregates,
)
from roadworthy.toolkit.scratch import checkpoint

CAMERA_KEYS = ("scene_token", "channel")


def _camera_offsets(samples: DataFrame, sensor_data: DataFrame) -> DataFrame:
    """Return the sample's earliest ``lidar_time`` and the ``offset`` from it per camera record."""
    lidar_times = (
        filter_by_modality(sensor_data, ["lidar"])
        .where(F.col("timestamp").isNotNull())
        .groupBy("sample_token")
        .agg(F.min("timestamp").alias("lidar_time"))
        .join(get_samples_with_scene(samples).drop("sample_time"), "sample_token")
    )
    camera_records = filter_by_modality(sensor_data, ["camera"]).select(
        "sample_token", "channel", "timestamp"
    )
    return lookup_join(camera_records.dropna(), lidar_times, ["sample_token"]).select(
        *CAMERA_KEYS,
        "lidar_time",
        elapsed_us(F.col("lidar_time"), F.col("timestamp")).alias("offset"),
    )


def median_offset_sync(
    samples: DataFrame, sensor_data: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Summarise each scene's timing residuals after subtracting each camera's median offset.

    Exact medians are computed from ranks, so a camera's offsets need not fit in one partition.
    The medians are not joined back either: the sum of absolute deviations from the median equals
    the sum of the upper half of the values minus the sum of the lower half.
    """
    offset, all_rows = F.col("offset"), F.lit(True)
    # Break ties by input partition ID so that many equal offsets can be split across blocks.
    offsets = _camera_offsets(samples, sensor_data).select(
        *CAMERA_KEYS, offset, F.spark_partition_id().alias("tie_break")
    )
    ranked = with_running_aggregates(
        offsets,
        CAMERA_KEYS,
        [offset, "tie_break"],
        below=count_before(all_rows),
        size=count_in_group(all_rows),
        least=min_in_group(offset),
    )
    centred_rank = F.col("below") * 2 + 1 - F.col("size")
    median = F.avg(F.when(F.abs(centred_rank) <= 1, offset))
    camera_stats = ranked.groupBy(*CAMERA_KEYS).agg(
        F.count("*").alias("records"),
        (F.min(offset) - median).alias("lowest"),
        (F.max(offset) - median).alias("highest"),
        # Subtract the minimum offset to keep the sum exact even if a clock is off by years.
        F.sum(F.signum(centred_rank) * (offset - F.col("least"))).alias("deviation"),
    )
    corrected_score = timing_score(
        F.col("mean_abs_residual_ms"), config.sync_threshold_ms
    )
    return (
        camera_stats.groupBy("scene_token")
        .agg(
            F.sum("records").alias("camera_records"),
            (F.min("lowest") / US_PER_MS).alias("min_residual_ms"),
            (F.max("highest") / US_PER_MS).alias("max_residual_ms"),
            (F.sum("deviation") / US_PER_MS / F.sum("records")).alias(
                "mean_abs_residual_ms"
            ),
        )
        .withColumn("d3_corrected", corrected_score)
    )


def fit_clock_drift(samples: DataFrame, sensor_data: DataFrame) -> DataFrame:
    """Estimate clock drift per scene and camera as the least-squares slope of offset over time.

    Cameras with fewer than three distinct lidar timestamps in the scene are excluded.
    """
    time = F.col("lidar_time")
    offset = F.col("offset")
    offsets = checkpoint(_camera_offsets(samples, sensor_data))
    bounds = offsets.groupBy(*CAMERA_KEYS).agg(
        F.min(time).alias("first"),
        F.max(time).alias("last"),
        F.min(offset).alias("least"),
    )
    # Shift both axes to start at zero per camera; raw epoch seconds would lose precision in the slope.
    elapsed_seconds = elapsed_us(F.col("first"), time) / US_PER_SECOND
    relative_offset_ms = (offset - F.col("least")) / US_PER_MS
    return (
        lookup_join(offsets, bounds, CAMERA_KEYS)
        .groupBy(*CAMERA_KEYS)
        .agg(
            F.count("*").alias("camera_records"),
            mean_ms(offset).alias("mean_offset_ms"),
            F.regr_slope(relative_offset_ms, elapsed_seconds).alias(
                "drift_ms_per_second"
            ),
            F.bool_or((time > F.col("first")) & (time < F.col("last"))).alias(
                "has_third_time"
            ),
        )
        .where("has_third_time")
        .drop("has_third_time")
    )
