"""Sample-level channel coverage and outages, which the scene coverage score does not capture.

A channel is expected in a scene only if it is listed in the sensor catalogue and appears in that
scene at least once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadworthy.functions.timing import US_PER_SECOND, time_span_us
from roadworthy.operators.checks import sample_scene_mapping
from roadworthy.operators.rollup import (
    get_distinct_names,
    get_samples_with_scene,
    get_timestamped_samples,
)
from roadworthy.operators.timeline import TIME_ORDER
from roadworthy.toolkit.frames import union_by_name
from roadworthy.toolkit.joins import lookup_join
from roadworthy.toolkit.ordering import with_position
from roadworthy.toolkit.scratch import checkpoint
from roadworthy.toolkit.vocabulary import (
    WORD_BITS,
    Vocabulary,
    decode_bitmask,
    vocabulary_index,
)


def channel_counts(samples: DataFrame, sensor_data: DataFrame) -> DataFrame:
    """Return the record count, covered sample count and total sample count for each channel.

    On complete, clean data the three counts are equal.
    """
    records = sensor_data.select("channel", F.lit(True).alias("record"))
    covered = get_distinct_names(
        sensor_data, "channel", sample_scene_mapping(samples), per="sample_token"
    )
    return (
        union_by_name([records, covered])
        .groupBy("channel")
        .agg(
            F.count("record").alias("record_count"),
            F.count("sample_token").alias("samples_covered"),
        )
        .withColumn("total_samples", samples.agg(F.count("*")).scalar())
    )


def sample_channel_audit(
    samples: DataFrame, sensor_data: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Return the samples in which an expected channel is missing or duplicated."""
    return (
        _with_channel_coverage(
            get_samples_with_scene(samples).drop("sample_time"), sensor_data, sensors
        )
        .where((F.size("missing_channels") > 0) | (F.size("repeated_channels") > 0))
        .select(
            "sample_token",
            "scene_token",
            "channels_present",
            "missing_channels",
            "repeated_channels",
        )
    )


def channel_outages(
    samples: DataFrame, sensor_data: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Return each maximal run of consecutive samples in which an expected channel is missing."""
    frames = with_position(
        get_timestamped_samples(samples), ["scene_token", *TIME_ORDER], "frame"
    )
    missing = _with_channel_coverage(frames, sensor_data, sensors).select(
        *frames.columns, F.explode("missing_channels").alias("channel")
    )
    # Gaps and islands: frame number minus row position is constant within a run.
    return (
        with_position(missing, ["scene_token", "channel", "frame"])
        .groupBy(
            "scene_token", "channel", (F.col("frame") - F.col("position")).alias("run")
        )
        .agg(
            F.min_by("sample_token", "frame").alias("first_sample_token"),
            F.max_by("sample_token", "frame").alias("last_sample_token"),
            F.count("*").alias("sample_count"),
            (time_span_us(F.col("sample_time")) / US_PER_SECOND).alias(
                "duration_seconds"
            ),
        )
        .drop("run")
    )


def _with_channel_coverage(
    samples: DataFrame, sensor_data: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Add ``channels_present`` and the sorted ``missing_channels`` and ``repeated_channels``."""
    vocabulary = Vocabulary.of(sensors, "channel")
    if vocabulary.complete and 0 < len(vocabulary.names) < WORD_BITS:
        return _channel_coverage_by_bitmask(
            samples, sensor_data, tuple(sorted(vocabulary.names))
        )
    return _channel_coverage_by_arrays(
        samples, sensor_data, sensors.select("channel").distinct()
    )


def _channel_coverage_by_bitmask(
    samples: DataFrame, sensor_data: DataFrame, channels: tuple[str, ...]
) -> DataFrame:
    """Compute channel coverage with bitmasks, shuffling only one row per sample.

    The catalogue must fit in a single-word bitmask.
    """

    def build_channel_mask(min_count: int) -> Column:
        return sum(
            (F.count_if(F.col("place") == bit + 1) >= min_count).cast("long")
            * (1 << bit)
            for bit in range(len(channels))
        )

    observed = (
        sensor_data.select(
            "sample_token", vocabulary_index(channels, F.col("channel")).alias("place")
        )
        .groupBy("sample_token")
        .agg(
            build_channel_mask(1).alias("heard"),
            build_channel_mask(2).alias("repeated"),
        )
    )
    empty_masks = {"heard": 0, "repeated": 0}
    coverage = checkpoint(
        samples.join(observed, "sample_token", "left").fillna(empty_masks)
    )
    expected = coverage.groupBy("scene_token").agg(F.bit_or("heard").alias("expected"))
    return lookup_join(coverage, expected, ["scene_token"]).select(
        *samples.columns,
        F.bit_count("heard").cast("long").alias("channels_present"),
        decode_bitmask(F.col("expected") - F.col("heard"), channels).alias(
            "missing_channels"
        ),
        decode_bitmask(F.col("repeated"), channels).alias("repeated_channels"),
    )


def _channel_coverage_by_arrays(
    samples: DataFrame, sensor_data: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compute channel coverage for any catalogue, using arrays bounded by the catalogue size."""
    observed = (
        lookup_join(
            sensor_data.select("sample_token", "channel"), channels, ["channel"]
        )
        .groupBy("sample_token", "channel")
        .count()
        .groupBy("sample_token")
        .agg(
            F.collect_set("channel").alias("heard"),
            F.collect_set(F.when(F.col("count") > 1, F.col("channel"))).alias(
                "repeated"
            ),
        )
    )
    coalesced_cols = {
        name: F.coalesce(name, F.array()) for name in ("heard", "repeated")
    }
    coverage = checkpoint(
        samples.join(observed, "sample_token", "left").withColumns(coalesced_cols)
    )
    expected = (
        coverage.select("scene_token", F.explode("heard").alias("channel"))
        .groupBy("scene_token")
        .agg(F.collect_set("channel").alias("expected"))
    )
    return lookup_join(coverage, expected, ["scene_token"]).select(
        *samples.columns,
        F.size("heard").cast("long").alias("channels_present"),
        F.sort_array(F.array_except("expected", "heard")).alias("missing_channels"),
        F.sort_array("repeated").alias("repeated_channels"),
    )
