"""Tests for audits and extended metrics on small, hand-verifiable datasets."""

import math

import pytest

from roadworthy.plans import audits, audits_sql, extensions
from tests.compare import assert_matches_sql, assert_same_rows
from tests.fleets import EPOCH, SECOND, SENSORS, make_rows


def scene_with_samples_at(*timestamps):
    return make_rows(
        "token scene_token timestamp",
        *((f"a{n}", "A", t) for n, t in enumerate(timestamps)),
    )


def test_gap_threshold_is_one_and_a_half_periods(spark, folder_with):
    data_dir = folder_with(
        samples=scene_with_samples_at(0, 749_999, 1_499_999, None, 3_499_999)
    )
    assert_same_rows(
        audits.dropped_frame_gaps(spark, data_dir),
        [("A", "a1", "a2", 749_999, 750.0, 1), ("A", "a2", "a4", 1_499_999, 2000.0, 3)],
    )


def test_capture_is_misfiled_only_if_another_sample_is_strictly_closer(
    spark, folder_with
):
    data_dir = folder_with(
        samples=scene_with_samples_at(0, SECOND, SECOND, 2 * SECOND),
        sensor_data=make_rows(
            "token sample_token timestamp",
            ("halfway", "a1", 500_000),
            ("beside a twin", "a2", 1_000_001),
            ("between two others", "a0", 1_500_000),
            ("long before", "a3", -9 * SECOND),
        ),
    )
    assert_same_rows(
        audits.misfiled_captures(spark, data_dir),
        [
            ("between two others", "A", "a0", "a1", 1500.0, 500.0),
            ("long before", "A", "a3", "a0", -11000.0, -9000.0),
        ],
    )


def test_outages_include_scene_boundaries_and_exclude_unseen_channels(
    spark, folder_with
):
    data_dir = folder_with(
        raw_sensor=SENSORS,
        samples=scene_with_samples_at(0, SECOND, 2 * SECOND, 60 * SECOND),
        sensor_data=make_rows("sample_token channel", ("a1", "lidar"), ("a2", "LIDAR")),
    )
    assert_same_rows(
        audits.channel_outages(spark, data_dir),
        [("A", "lidar", "a0", "a0", 1, 0.0), ("A", "lidar", "a2", "a3", 2, 58.0)],
    )


@pytest.mark.parametrize("listed", [63, 64])
def test_channel_audit_at_bitmask_word_boundary(spark, folder_with, listed):
    channels = [f"channel {n}" for n in range(listed)]
    records = [("a0", name) for name in channels * 2] + [
        ("a1", name) for name in channels[::2]
    ]
    data_dir = folder_with(
        raw_sensor=make_rows("channel", *zip(channels)),
        samples=scene_with_samples_at(0, 1, 2),
        sensor_data=make_rows("sample_token channel", *records),
    )
    audit_df = audits.sample_channel_audit(spark, data_dir)
    assert_matches_sql(audit_df, audits_sql.SAMPLE_CHANNEL_AUDIT, data_dir)


def test_ghost_run_ends_on_null_count_but_not_on_missing_annotation(spark, folder_with):
    lidar_hits = {"a0": 0, "a2": 0, "a3": 0, "a4": None, "a5": 0}
    data_dir = folder_with(
        samples=scene_with_samples_at(*range(6)),
        annotations=make_rows(
            "sample_token instance_token num_lidar_pts num_radar_pts",
            *((sample, "van", count, 0) for sample, count in lidar_hits.items()),
        ),
    )
    assert_same_rows(
        audits.ghost_tracks(spark, data_dir), [("A", "van", 5, 4, 3, False)]
    )


@pytest.mark.parametrize(
    ("start", "camera_shift"), [(0, 0), (2**62, 0), (EPOCH, -EPOCH)]
)
def test_constant_clock_offset_does_not_affect_residuals_or_drift(
    spark, folder_with, start, camera_shift
):
    records = []
    for n in range(40):
        records.append((f"a{n}", "lidar", "roof", start + n * SECOND))
        records.append(
            (f"a{n}", "camera", "nose", start + n * (SECOND + 3) + camera_shift)
        )
    data_dir = folder_with(
        samples=scene_with_samples_at(*range(40)),
        sensor_data=make_rows("sample_token modality channel timestamp", *records),
    )
    assert_same_rows(
        extensions.median_offset_sync(spark, data_dir),
        [("A", 40, -0.0585, 0.0585, 0.03, 99.95)],
    )
    drift_df = extensions.clock_drift_fit(spark, data_dir).select("drift_ms_per_second")
    assert_same_rows(drift_df, [(0.003,)])


def test_rare_category_is_weighted_above_common_category(spark, folder_with):
    labels = [("a", "car")] * 3 + [("b", "horse"), ("c", "Horse")]
    data_dir = folder_with(
        raw_category=make_rows("name", ("car",), ("horse",), ("tram",)),
        samples=make_rows("token scene_token", ("a", "A"), ("b", "B"), ("c", "C")),
        annotations=make_rows("sample_token category_name", *labels),
    )
    car_weight = math.log(1 + 4 / 3)
    horse_weight = math.log(1 + 4 / 1)
    assert_same_rows(
        extensions.rarity_weighted_diversity(spark, data_dir),
        [
            ("A", 1, 100 * car_weight / (car_weight + horse_weight), "car"),
            ("B", 1, 100 * horse_weight / (car_weight + horse_weight), "horse"),
            ("C", 0, 0.0, None),
        ],
    )
