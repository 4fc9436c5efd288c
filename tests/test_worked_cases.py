"""Tests of job output against hand-calculated results, mostly on ``fleets.worked_example``."""

import math
import statistics
from dataclasses import replace
from typing import NamedTuple

import pytest

from roadworthy.config import DEFAULT, DIMENSIONS
from roadworthy.plans import (
    analysis,
    audits,
    curation,
    extensions,
    reporting,
    runs,
    tuning,
)
from roadworthy.streaming import replay
from roadworthy.toolkit.scratch import checkpoint
from tests.compare import assert_same_rows
from tests.fleets import EPOCH, SENSORS, make_rows, worked_example, write_tables
from tests.running import run_jobs_concurrently


class Case(NamedTuple):
    """Expected rows, table overrides for the worked example, and job options for one test case."""

    rows: list[tuple]
    tables: dict = {}
    options: dict = {}
    only: str = "true"


# Scores for the five dimensions and the DRS, each listed for scenes A, B, C and E.
*DIMENSION_SCORES, DRS = [
    (100, 25, 8.3, 16.7),
    (100, 50, 100, 0),
    (90, 0, 0, 0),
    (100, 25, 0, 0),
    (13, 8.7, 0, 0),
    (89.3, 24.6, 27.1, 4.2),
]
HEADERS = {
    "scenes": make_rows(
        "token nbr_samples log_token first_sample_token last_sample_token",
        ("A", 3, "north", "a1", "a3"),
        ("B", 2, "north", "b2", "b2"),
        ("C", 2, None, "gone", ""),
        ("D", 0, None, "a1", None),
        ("E", 1, None, None, None),
    )
}
# Delivery 1 completes B's frames, delivery 2 resends that update, and delivery 5 moves C's only
# sensor record to A.
DELIVERIES = {
    "raw_scene": make_rows(
        "delivery row_no token nbr_samples",
        *[
            (1, 1, "B", 9),
            (1, 2, "B", 4),
            (1, 3, "F", 1),
            (2, 1, "B", 4),
            (2, 2, None, 1),
        ],
    ),
    "raw_sample": make_rows(
        "delivery row_no token scene_token timestamp", (5, 1, "c1", "A", EPOCH)
    ),
}
CAPTURES = {
    "raw_sensor": SENSORS,
    "raw_calibrated_sensor": make_rows("token sensor_token", ("roof", "s0")),
    "raw_sample": make_rows("delivery row_no token", (1, 1, "prompt"), (3, 1, "late")),
    "raw_sample_data": make_rows(
        "delivery row_no token sample_token calibrated_sensor_token timestamp is_key_frame",
        (1, 1, "r1", "late", "roof", -1, True),
        (1, 2, "r2", "prompt", "roof", 0, True),
        (2, 1, "r3", "late", "roof", 59_999_999, True),
        (2, 1, "r3", "late", "roof", 59_999_999, True),
        (2, 2, "r4", "between", "roof", 5, False),
        (2, 3, "r5", "never", "unknown", 5, True),
        (3, 1, "r6", "a1", "roof", None, True),
    ),
}

CASES = {
    extensions.radar_quality: Case(
        [
            ("A", 100.0, 80.0, 2 / 3, 1),
            ("B", 10.0, 0.0, 0.0, 0),
            ("C", 10.0, 0.0, None, 0),
            ("D", 0.0, None, 0.0, 0),
            ("E", 0.0, None, None, 0),
        ]
    ),
    # Category weights are ln(1 + 4/3) for cars and ln(1 + 4) for cones. B's camera timestamps
    # deviate from their median by 30 ms.
    extensions.extended_readiness_score: Case(
        [
            ("A", 100.0, 100.0, 100.0, 100.0, 34.5, 63.3, 89.8, 89.3, 0.5, "Good"),
            (
                "B",
                25.0,
                50.0,
                50.0,
                25.0,
                100.0,
                35.0,
                43.5,
                24.6,
                18.9,
                "Needs Repair",
            ),
            ("C", 8.3, 100.0, 0.0, 0.0, 0.0, 35.0, 25.2, 27.1, -1.9, "Reject"),
            ("E", 16.7, 0.0, 100.0, 0.0, 0.0, 0.0, 23.3, 4.2, 19.1, "Reject"),
        ],
        {"raw_category": make_rows("name", ("car",), ("cone",))},
    ),
    runs.score_history: Case(
        [
            (1, 4, 157.7 / 4, 4.2, 89.3, 0, 1, 0, 0, 3),
            (2, 4, 157.7 / 4, 4.2, 89.3, 0, 1, 0, 0, 3),
            (5, 3, 132.7 / 3, 4.2, 91.4, 1, 0, 0, 0, 2),
        ],
        DELIVERIES,
    ),
    runs.delivery_change_log: Case(
        [
            ("scenes", 1, 3, 1, 1, 0),
            ("scenes", 2, 1, 0, 0, 1),
            ("samples", 5, 1, 0, 1, 0),
        ],
        DELIVERIES,
    ),
    analysis.score_loss_attribution: Case(
        [
            ("A", 89.3, 10.7, 8.7, "d5_scene_diversity", 98.0, "Excellent"),
            ("B", 24.6, 75.38, 20.0, "d3_timestamp_alignment", 44.6, "Needs Repair"),
            ("C", 27.1, 72.925, 22.925, "d1_sensor_coverage", 50.025, "Needs Repair"),
            ("E", 4.2, 95.825, 25.0, "d2_frame_completeness", 29.2, "Reject"),
        ]
    ),
    analysis.dimension_influence: Case(
        [
            (
                name,
                statistics.fmean(scores),
                statistics.pstdev(scores),
                statistics.correlation(scores, DRS),
                weight * statistics.covariance(scores, DRS) / statistics.variance(DRS),
            )
            for name, scores, weight in zip(
                DIMENSIONS, DIMENSION_SCORES, DEFAULT.weights
            )
        ]
    ),
    reporting.dimension_ranges: Case(
        [
            ("d1_sensor_coverage", 8.3, 100.0, 91.7, 0, True),
            ("d2_frame_completeness", 0.0, 100.0, 100.0, 0, True),
            ("d3_timestamp_alignment", 0.0, 90.0, 90.0, 0, True),
            ("d4_annotation_validity", 0.0, 100.0, 100.0, 0, True),
            ("d5_scene_diversity", 0.0, 13.0, 13.0, 0, True),
        ]
    ),
    reporting.scene_drilldown: Case(
        [
            (
                "A",
                "harbour",
                1,
                "Sensor Coverage",
                100.0,
                12.0,
                12.0,
                None,
                89.3,
                "Good",
            ),
            (
                "A",
                "harbour",
                2,
                "Frame Completeness",
                100.0,
                3.0,
                2.0,
                None,
                89.3,
                "Good",
            ),
            (
                "A",
                "harbour",
                3,
                "Timestamp Alignment",
                90.0,
                6.0,
                60.0,
                None,
                89.3,
                "Good",
            ),
            (
                "A",
                "harbour",
                4,
                "Annotation Validity",
                100.0,
                3.0,
                3.0,
                0,
                89.3,
                "Good",
            ),
            ("A", "harbour", 5, "Scene Diversity", 13.0, 3.0, 23.0, None, 89.3, "Good"),
        ],
        options={"names": ["harbour", "depot", "Tunnel"]},
    ),
    analysis.log_readiness: Case(
        [
            (
                "north",
                2,
                62.5,
                75.0,
                45.0,
                62.5,
                10.85,
                56.95,
                24.6,
                "B",
                0,
                1,
                0,
                0,
                1,
            ),
            (None, 2, 12.5, 50.0, 0.0, 0.0, 0.0, 15.65, 4.2, "E", 0, 0, 0, 0, 2),
        ],
        HEADERS,
    ),
    analysis.score_outcome_validation: Case(
        [
            ("above_80", 1, 89.3, 90.0, None, None),
            ("up_to_80", 2, 25.85, 40.0, math.sqrt(200), 1.0),
            (
                *("all", 3, 47.0, 170 / 3, math.sqrt(2800 / 3)),
                statistics.correlation(DRS[:3], [90, 30, 50]),
            ),
        ],
        {
            "raw_scene": make_rows(
                "delivery row_no token outcome",
                *[(2, 1, "A", 90), (1, 9, "A", 10), (1, 1, "B", 30), (1, 2, "C", 50)],
                *[(1, 3, "D", 70), (1, 4, "E", math.nan)],
            )
        },
    ),
    audits.orphan_audit: Case(
        [
            ("samples.scene_token", 10, 0, 0, 0),
            ("samples.prev", 10, 10, 0, 0),
            ("samples.next", 10, 10, 0, 0),
            ("scenes.first_sample_token", 5, 1, 1, 1),
            ("scenes.last_sample_token", 5, 3, 0, 0),
            ("sensor_data.sample_token", 45, 0, 1, 1),
            ("annotations.sample_token", 7, 0, 1, 1),
        ],
        HEADERS,
    ),
    audits.missing_dimension_audit: Case(
        [
            *[("C", "no_sync_records", True), ("C", "no_annotations", True)],
            *[("D", "no_sensor_records", False), ("D", "no_sync_records", False)],
            *[("E", "no_duration", True), ("E", "no_annotations", True)],
        ]
    ),
    audits.scene_header_audit: Case(
        [
            ("A", 3, 3, True, True, True, 100.0, 100.0),
            ("B", 2, 2, True, False, True, 50.0, 50.0),
            ("C", 2, 2, True, False, False, 100.0, 100.0),
            ("D", 0, 2, False, False, False, 0.0, 100.0),
            ("E", 1, 1, True, False, False, 0.0, 0.0),
        ],
        HEADERS,
    ),
    audits.out_of_sync_runs: Case(
        [("B", "b1", "b2", 2, 60.0, 90.0), ("E", "e1", "e1", 1, 60.0, 60.0)],
        options={"config": replace(DEFAULT, sync_threshold_ms=6)},
    ),
    audits.channel_counts: Case(
        [
            *[("lidar", 6, 6, 10), ("camera", 4, 3, 10), ("radar", 2, 2, 10)],
            *[(f"camera {number}", 3, 3, 10) for number in range(6)],
            *[(f"radar {number}", 3, 3, 10) for number in range(5)],
        ]
    ),
    audits.sample_channel_audit: Case(
        [("a1", "A", 2, [], ["lidar"]), ("a2", "A", 1, ["lidar"], [])],
        {
            "raw_sensor": SENSORS,
            "sensor_data": make_rows(
                "sample_token channel",
                *[
                    ("a1", "lidar"),
                    ("a1", "lidar"),
                    ("a1", "cam_front"),
                    ("a2", "cam_front"),
                ],
                *[
                    ("a2", "LIDAR"),
                    ("a3", "lidar"),
                    ("a3", "cam_front"),
                    ("b1", "unlisted"),
                ],
            ),
        },
    ),
    audits.ghost_breakdown: Case(
        [
            ("cell", "car", "1", 2, 1, 2, 1, 1.0),
            ("cell", "car", None, 1, 0, 0, 1, 0.0),
            ("cell", None, "1", 1, 1, 0, 0, 0.0),
            ("category", "car", None, 3, 1, 2, 2, 2 / 3),
            ("category", None, None, 1, 1, 0, 0, 0.0),
            ("visibility", None, "1", 3, 2, 2, 1, 2 / 3),
            ("visibility", None, None, 1, 0, 0, 1, 0.0),
            ("total", None, None, 4, 2, 2, 2, 0.5),
        ],
        {
            "annotations": make_rows(
                "category_name visibility_token num_lidar_pts num_radar_pts valid_flag",
                *[("car", "1", 0, 0, True), ("car", "1", 0, 0, None)],
                *[("car", None, 2, None, False), (None, "1", 0, None, True)],
            )
        },
    ),
    tuning.sync_delta_profile: Case(
        [("camera_lidar", 7, 0.0, 198 / 7, 90.0), ("all_sensors", 8, 0.0, 52.5, 90.0)]
    ),
    tuning.sync_threshold_sweep: Case(
        [
            ("camera_lidar", 30, 6, 4, 3, 80 / 3, 2),
            ("camera_lidar", 120, 6, 6, 3, 65.0, 0),
            ("all_sensors", 30, 7, 2, 4, 25.0, 3),
            ("all_sensors", 120, 7, 7, 4, 175 / 3, 0),
        ],
        only="threshold_ms IN (30, 120)",
    ),
    tuning.lidar_threshold_sweep: Case(
        [
            *[("A", points, 3, 3, 100.0) for points in (1, 2, 5)],
            ("A", 10, 3, 2, 200 / 3),
            *[("B", points, 2, 1, 25.0) for points in (1, 2)],
            *[("B", points, 2, 0, 0.0) for points in (5, 10)],
            ("D", 1, 1, 1, 100.0),
            *[("D", points, 1, 0, 0.0) for points in (2, 5, 10)],
        ]
    ),
    tuning.compare_sync_designs: Case(
        [
            ("A", 90.0, 0.0, 89.3, 71.3, "Good", "Marginal"),
            ("B", 0.0, 0.0, 24.6, 24.6, "Reject", "Reject"),
            ("C", 0.0, 100.0, 27.1, 47.1, "Reject", "Needs Repair"),
            ("E", 0.0, 0.0, 4.2, 4.2, "Reject", "Reject"),
        ]
    ),
    curation.publish_ready_scenes: Case(
        [
            ("A", "published", 89.3, 1, 3, 36, 3),
            ("B", "held", 24.6, 0, 0, 0, 0),
            ("C", "published", 27.1, 1, 2, 1, 0),
            ("D", "unscored", None, 0, 0, 0, 0),
            ("E", "held", 4.2, 0, 0, 0, 0),
        ],
        options={"min_score": 27.1},
    ),
    # Dropping B's ghost annotation leaves only valid annotations, but one fewer category.
    curation.repair_and_rescore: Case(
        [("B", 0, 1, 0, False, 24.6, 39.2, "Reject", "Reject")],
        only="old_drs != new_drs",
    ),
    replay.stream_annotation_validity: Case(
        [("car", 2, 1, 1, 0.5)],
        {
            "raw_category": make_rows("token name", ("c0", "car"), ("c1", "cone")),
            "raw_instance": make_rows(
                "token category_token", ("van", "c0"), ("pylon", "c1")
            ),
            "raw_sample_annotation": make_rows(
                "delivery row_no token instance_token num_lidar_pts num_radar_pts",
                *[(1, 1, "x", "pylon", 0, 0), (1, 2, "y", "van", 0, 0)],
                *[(2, 1, "x", "van", 3, 0), (2, 2, "y", "unknown", 3, 0)],
            ),
        },
    ),
    replay.stream_channel_activity: Case(
        [(-60_000_000, "lidar", 1, 1, -1, -1), (0, "lidar", 3, 2, 0, 59_999_999)],
        CAPTURES,
    ),
    replay.stream_early_captures: Case(
        [("late", "resolved", 1, 3, 2), ("never", "waiting", 2, None, 1)], CAPTURES
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dirs = {
        job: write_tables(
            tmp_path_factory.mktemp("case"), **(worked_example() | case.tables)
        )
        for job, case in CASES.items()
    }
    return run_jobs_concurrently(
        request,
        lambda job: checkpoint(job(spark, data_dirs[job], **CASES[job].options)),
    )


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_matches_hand_calculated_result(results, job):
    assert_same_rows(results[job].result().where(CASES[job].only), CASES[job].rows)
