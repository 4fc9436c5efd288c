"""Detect data quality issues in each scene's time-ordered samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.functions.timing import US_PER_MS, elapsed_us, mean_ms, sync_span_us
from roadworthy.operators.checks import filter_by_modality
from roadworthy.operators.rollup import get_timestamped_samples
from roadworthy.toolkit.frames import union_by_name
from roadworthy.toolkit.joins import lookup_join, prefilter
from roadworthy.toolkit.ordering import (
    count_before,
    max_before,
    min_after,
    with_running_aggregates,
)
from roadworthy.toolkit.scratch import checkpoint

SCENE_KEY = ["scene_token"]
TIME_ORDER = ["sample_time", "sample_token"]


def dropped_frame_gaps(
    samples: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Find pairs of consecutive samples far enough apart to indicate a dropped keyframe."""
    paired = with_running_aggregates(
        get_timestamped_samples(samples),
        SCENE_KEY,
        TIME_ORDER,
        before=max_before(F.struct(*TIME_ORDER)),
    )
    start = F.col("before.sample_time")
    end = F.col("sample_time")
    period = config.frame_period_us
    periods = F.call_function(
        "div", end.cast("decimal(20)") - start + period // 2, F.lit(period)
    )
    return paired.where(elapsed_us(start, end) >= config.frame_gap_us).select(
        "scene_token",
        F.col("before.sample_token").alias("before_token"),
        F.col("sample_token").alias("after_token"),
        start.alias("gap_start"),
        (elapsed_us(start, end) / US_PER_MS).alias("gap_ms"),
        (periods - 1).alias("missing_frames"),
    )


def find_out_of_sync_runs(
    samples: DataFrame, sensor_data: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Find each maximal run of consecutive samples whose captures exceed the sync threshold."""
    out_of_sync = (
        filter_by_modality(sensor_data, config.sync_modalities)
        .groupBy("sample_token")
        .agg(sync_span_us(None).alias("span"))
        .where(F.col("span") / US_PER_MS > config.sync_threshold_ms)
    )
    flagged = get_timestamped_samples(samples).join(out_of_sync, "sample_token", "left")
    sort_key = F.struct(*TIME_ORDER)
    span = F.col("span")
    # Gaps and islands: samples in the same run have the same number of unflagged predecessors.
    return (
        with_running_aggregates(
            flagged, SCENE_KEY, TIME_ORDER, run=count_before(span.isNull())
        )
        .where(span.isNotNull())
        .groupBy("scene_token", "run")
        .agg(
            F.min(sort_key)["sample_token"].alias("first_sample_token"),
            F.max(sort_key)["sample_token"].alias("last_sample_token"),
            F.count("*").alias("sample_count"),
            mean_ms(span).alias("mean_delta_ms"),
            (F.max(span) / US_PER_MS).alias("max_delta_ms"),
        )
        .drop("run")
    )


def find_misfiled_captures(samples: DataFrame, sensor_data: DataFrame) -> DataFrame:
    """Find sensor records closer in time to another sample in their scene than to their own.

    Works as an as-of join: candidates are unioned and sorted with the scene's samples to find the
    previous and next sample at any distance, without pairwise comparisons.
    """
    timestamped_samples = get_timestamped_samples(samples)
    candidates = _find_misfiled_candidates(timestamped_samples, sensor_data)
    sample_times = (
        prefilter(timestamped_samples, candidates.select("scene_token").distinct())
        .groupBy("scene_token", "sample_time")
        .agg(F.min("sample_token").alias("sample_token"))
        .withColumns(
            {"timestamp": F.col("sample_time"), "moment": F.struct(*TIME_ORDER)}
        )
        .drop(*TIME_ORDER)
    )
    interleaved = with_running_aggregates(
        union_by_name([candidates, sample_times]),
        SCENE_KEY,
        ["timestamp", "token"],
        before=max_before(F.col("moment")),
        after=min_after(F.col("moment")),
    )
    time = F.col("timestamp")
    next_is_closer = elapsed_us(time, F.col("after.sample_time")) < elapsed_us(
        F.col("before.sample_time"), time
    )
    nearest = F.when(next_is_closer, F.col("after")).otherwise(
        F.coalesce("before", "after")
    )
    own_offset = elapsed_us(F.col("sample_time"), time)
    nearest_offset = elapsed_us(F.col("nearest.sample_time"), time)
    return (
        interleaved.withColumn("nearest", nearest)
        .where(F.abs(nearest_offset) < F.abs(own_offset))
        .select(
            "token",
            "scene_token",
            "sample_token",
            F.col("nearest.sample_token").alias("nearest_sample_token"),
            (own_offset / US_PER_MS).alias("own_offset_ms"),
            (nearest_offset / US_PER_MS).alias("nearest_offset_ms"),
        )
    )


def _find_misfiled_candidates(
    timestamped_samples: DataFrame, sensor_data: DataFrame
) -> DataFrame:
    """Find records timestamped more than halfway from their sample to an adjacent sample.

    Such records are rare. Samples are prefiltered on their earliest and latest record timestamps,
    so most records are not joined.
    """
    sample_time = F.col("sample_time")

    def crosses_midpoint(earliest: str, latest: str) -> Column:
        too_early = elapsed_us(F.col(earliest), sample_time) * 2 > elapsed_us(
            F.col("before"), sample_time
        )
        too_late = elapsed_us(sample_time, F.col(latest)) * 2 > elapsed_us(
            sample_time, F.col("after")
        )
        return too_early | too_late

    records = sensor_data.select("token", "sample_token", "timestamp")
    time_bounds = records.groupBy("sample_token").agg(
        F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest")
    )
    candidate_samples = checkpoint(
        with_running_aggregates(
            timestamped_samples,
            SCENE_KEY,
            TIME_ORDER,
            before=max_before(sample_time),
            after=min_after(sample_time),
        )
        .join(time_bounds, "sample_token")
        .where(crosses_midpoint("earliest", "latest"))
    )
    return checkpoint(
        lookup_join(records, candidate_samples, ["sample_token"], measure=True)
        .where(crosses_midpoint("timestamp", "timestamp"))
        .select("token", "timestamp", *timestamped_samples.columns)
    )


def merge_intervals(intervals: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Merge a scene's intervals that overlap or are not separated by a dropped frame.

    An interval has ``scene_token``, ``start_timestamp``, ``end_timestamp`` and ``frame_count``;
    a single frame has equal start and end. No frame may be counted in more than one interval.
    """
    start = F.col("start_timestamp")
    end = F.col("end_timestamp")
    with_previous_end = with_running_aggregates(
        intervals, SCENE_KEY, [start], reach=max_before(end)
    )
    starts_group = F.coalesce(
        elapsed_us(F.col("reach"), start) >= config.frame_gap_us, F.lit(True)
    )
    numbered = with_running_aggregates(
        with_previous_end.withColumn("opens", starts_group),
        SCENE_KEY,
        [start],
        opened=count_before(F.col("opens")),
    )
    return (
        numbered.groupBy("scene_token", F.col("opened") + F.col("opens").cast("long"))
        .agg(
            F.min(start).alias("start_timestamp"),
            F.max(end).alias("end_timestamp"),
            F.sum("frame_count").alias("frame_count"),
        )
        .select(*intervals.columns)
    )
