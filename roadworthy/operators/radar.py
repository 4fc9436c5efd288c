"""Radar quality metrics. Radar is the all-weather backup, but the default score barely uses it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.functions.numbers import total
from roadworthy.functions.timing import US_PER_MS, elapsed_us
from roadworthy.operators.checks import filter_by_modality
from roadworthy.operators.rollup import (
    FactSpec,
    get_samples_with_scene,
    roll_up,
    build_additive_facts,
)
from roadworthy.toolkit.joins import lookup_join
from roadworthy.toolkit.vocabulary import Vocabulary

EXPECTED_RADARS = 5


def build_radar_facts(
    samples: DataFrame,
    sensor_data: DataFrame,
    channels: Vocabulary | None = None,
    expected_radars: int = EXPECTED_RADARS,
) -> FactSpec:
    """Build the spec for per-scene ``radar_coverage`` and ``mean_abs_offset_ms``.

    Passing ``channels`` avoids an extra scan.
    """
    records = filter_by_modality(sensor_data, ["radar"]).select(
        "sample_token", "channel", "timestamp"
    )
    channels = channels or Vocabulary.of(records, "channel")
    offset = F.abs(elapsed_us(F.col("sample_time"), F.col("timestamp")))
    return FactSpec(
        lookup_join(
            records,
            get_samples_with_scene(samples).drop("scene_token"),
            ["sample_token"],
        ),
        per_sample={
            "radars": F.least(channels.count_distinct(), F.lit(expected_radars)),
            "offsets": F.sum(offset),
            "timed": F.count(offset),
        },
        per_scene={
            "radar_coverage": total("radars") / F.count("*") / expected_radars * 100,
            "mean_abs_offset_ms": F.try_divide(
                F.sum("offsets") / US_PER_MS, F.sum("timed")
            ),
        },
    )


def with_radar_confirmation(annotation_facts: FactSpec) -> FactSpec:
    """Add ``radar_confirmed_ratio`` and ``radar_only_annotations`` to an annotation fact spec."""
    has_radar_points = F.col("num_radar_pts") > 0
    return annotation_facts.also(
        per_sample={
            "labelled": F.count("*"),
            "echoed": F.count_if(has_radar_points),
            "echoed_only": F.count_if(has_radar_points & (F.col("num_lidar_pts") == 0)),
        },
        per_scene={
            "radar_confirmed_ratio": F.sum("echoed") / F.sum("labelled"),
            "radar_only_annotations": total("echoed_only"),
        },
    )


def compute_radar_quality(
    samples: DataFrame,
    sensor_data: DataFrame,
    annotations: DataFrame,
    expected_radars: int = EXPECTED_RADARS,
) -> DataFrame:
    """Compute radar coverage, timestamp offset and annotation confirmation metrics per scene."""
    radar_facts = build_radar_facts(
        samples, sensor_data, expected_radars=expected_radars
    )
    return roll_up(
        samples,
        radar_facts,
        with_radar_confirmation(build_additive_facts(annotations, {})),
    )
