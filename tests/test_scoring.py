"""Tests for scores and reports, using examples that can be verified by hand."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.dataset import Dataset
from roadworthy.functions.numbers import round_score
from roadworthy.operators import reports, scoring
from roadworthy.operators.incremental import filter_by_scene_names
from roadworthy.plans import (
    analysis,
    reporting,
    reporting_sql,
    scores,
    validation,
    validation_sql,
)
from roadworthy.schemas import DOUBLE, build_schema
from roadworthy.session import session_settings
from roadworthy.sources.parquet import read_parquet
from roadworthy.sources.published import read_published
from roadworthy.sources.store import open_dataset
from roadworthy.toolkit.frames import create_small_dataframe
from tests.compare import assert_matches_sql, assert_same_rows
from tests.fleets import EPOCH, SECOND, make_rows


def create_drs_scores(spark, values):
    return create_small_dataframe(spark, zip(values), build_schema(drs_score=DOUBLE))


def test_worked_example(spark, worked_dir):
    assert_same_rows(
        reporting.readiness_band(spark, worked_dir),
        [
            ("A", 100.0, 100.0, 90.0, 100.0, 13.0, 89.3, "Good"),
            ("B", 25.0, 50.0, 0.0, 25.0, 8.7, 24.6, "Reject"),
            ("C", 8.3, 100.0, 0.0, 0.0, 0.0, 27.1, "Reject"),
            ("E", 16.7, 0.0, 0.0, 0.0, 0.0, 4.2, "Reject"),
        ],
    )


def test_timestamp_alignment_passes_at_threshold_and_ignores_radar(spark, worked_dir):
    deltas = {
        "a1": 6.0,
        "a2": 6.0,
        "a3": 6.0,
        "b1": 30.0,
        "b2": 90.0,
        "e1": 60.0,
        "unknown": 0.0,
    }
    assert_same_rows(
        validation.check_timestamp_alignment(spark, worked_dir),
        [(sample, delta, sample != "b2") for sample, delta in deltas.items()],
    )


def test_per_sample_scoring_limits_impact_of_outlier_sample(spark, worked_dir):
    assert_same_rows(
        scores.timestamp_alignment_per_sample(spark, worked_dir),
        [("A", 3, 90.0, 90.0), ("B", 2, 25.0, 0.0), ("E", 1, 0.0, 0.0)],
    )


def test_scoring_applies_all_config_parameters(spark, worked_dir):
    config = ScoringConfig(
        sync_threshold_ms=100,
        sync_modalities=None,
        expected_channels=10,
        capture_hz=4,
        total_categories=2,
        weights=(0.5, 0.2, 0.1, 0.1, 0.1),
        band_cutoffs=(99, 98, 97, 96),
    )
    scene_df = reporting.readiness_band(spark, worked_dir, config).where(
        "scene_token = 'A'"
    )
    assert_same_rows(
        scene_df, [("A", 120.0, 75.0, 20.0, 100.0, 100.0, 97.0, "Marginal")]
    )


@pytest.mark.parametrize(
    "change",
    [
        {"sync_threshold_ms": 0},
        {"sync_modalities": ()},
        {"weights": (0.5, 0.5)},
        {"weights": (0.5, 0.5, 0.5, 0, -0.5)},
        {"weights": (1, 1, 1, 1, 1)},
        {"band_cutoffs": (41, 61, 76, 90)},
    ],
)
def test_rejects_invalid_config(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        replace(DEFAULT, **change)


def test_rounding_matches_python_on_ties(spark):
    values = [n / 200 for n in range(-400, 22_001)] + [
        72.35,
        1e17,
        -123_456_789.25,
        1e-300,
    ]
    rounded = (
        create_drs_scores(spark, values)
        .select(round_score(F.col("drs_score")))
        .collect()
    )
    assert [row[0] for row in rounded] == [round(value, 1) for value in values]


def test_band_cutoffs_are_inclusive(spark):
    bands = {
        90.0: "Excellent",
        89.9: "Good",
        76.0: "Good",
        75.9: "Marginal",
        61.0: "Marginal",
        60.9: "Needs Repair",
        41.0: "Needs Repair",
        40.9: "Reject",
    }
    assert_same_rows(reports.with_band(create_drs_scores(spark, bands)), bands.items())


@pytest.mark.parametrize(("highest", "tight"), [(80.0, False), (79.9, True)])
def test_clusters_tightly_when_score_range_is_below_ten(spark, highest, tight):
    overview_df = reports.dataset_overview(create_drs_scores(spark, [70.0, highest]))
    assert overview_df.first().clusters_tightly is tight


def test_separately_computed_dimensions_match_readiness_score(spark, messy_dir):
    combined_df = scoring.combine(scores.merge_dimensions(spark, messy_dir))
    assert sorted(combined_df.collect()) == sorted(
        scores.readiness_score(spark, messy_dir).collect()
    )


def test_distinct_count_is_exact_when_names_exceed_bitmask_width(spark, folder_with):
    data_dir = folder_with(
        samples=make_rows("token scene_token", ("a1", "A"), ("a2", "A"), ("b1", "B")),
        sensor_data=make_rows(
            "sample_token channel",
            *(("a1", f"channel {n}") for n in range(300)),
            *(("a2", f"channel {n}") for n in range(100, 400)),
            *(("b1", f"channel {n}") for n in range(0, 400, 31)),
        ),
    )
    assert_same_rows(
        scores.sensor_coverage(spark, data_dir),
        [("A", 400, 400 / 12 * 100), ("B", 13, 13 / 12 * 100)],
    )


def test_scene_detail_returns_highest_scoring_scene_for_duplicate_name(
    spark, worked_dir
):
    (detail,) = reporting.scene_detail(spark, worked_dir, name="harbour").collect()
    assert (detail.scene_token, detail.drs_score, detail.scenes_with_name) == (
        "A",
        89.3,
        2,
    )


def test_leaderboard_is_sorted_by_score_then_scene_token(spark, messy_dir, at_scale):
    rows = reporting.leaderboard(spark, messy_dir).collect()
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: (-row.drs_score, row.scene_token))


def test_dashboard_report_overwrites_all_output_tables(
    spark, worked_dir, messy_dir, tmp_path
):
    reporting.dashboard_report(spark, worked_dir, out_dir=str(tmp_path))
    reporting.dashboard_report(spark, messy_dir, out_dir=str(tmp_path))
    for name, sql in {
        "leaderboard": reporting_sql.LEADERBOARD,
        "subscore_breakdown": reporting_sql.SUBSCORE_BREAKDOWN,
        "dataset_overview": reporting_sql.DATASET_OVERVIEW,
        "annotation_quality": reporting_sql.ANNOTATION_QUALITY,
    }.items():
        assert_matches_sql(read_published(spark, str(tmp_path))[name], sql, messy_dir)


def test_validation_writes_results_of_all_checks(spark, messy_dir, tmp_path):
    validation.validate_store(spark, messy_dir, out_dir=str(tmp_path))
    for name, sql in {
        "check_frame_completeness": validation_sql.CHECK_FRAME_COMPLETENESS,
        "check_timestamp_alignment": validation_sql.CHECK_TIMESTAMP_ALIGNMENT,
        "check_annotation_validity": validation_sql.CHECK_ANNOTATION_VALIDITY,
    }.items():
        assert_matches_sql(read_published(spark, str(tmp_path))[name], sql, messy_dir)


def test_logs_output_path_when_out_dir_is_omitted(spark, worked_dir, caplog):
    validation.validate_store(spark, worked_dir)
    out_dir = caplog.messages[-1].split()[-1]
    assert read_published(spark, out_dir)["check_frame_completeness"].count() == 5


def test_scene_name_filter_excludes_rows_from_other_scenes(spark, worked_dir):
    filtered = filter_by_scene_names(open_dataset(spark, worked_dir), ["tunnel"])
    assert [filtered[name].count() for name in ("samples", "sensor_data")] == [2, 1]
    subscores = reporting.subscore_breakdown(spark, worked_dir, name="tunnel").collect()
    assert [row.score for row in sorted(subscores)] == [8.3, 100, 0, 0, 0]


def test_supports_custom_weight_profiles(spark, worked_dir):
    profiles = {"frames": (0, 1, 0, 0, 0), "sensors": (1, 0, 0, 0, 0)}
    assert_same_rows(
        analysis.reweighted_scores(spark, worked_dir, profiles=profiles).where(
            "scene_token = 'C'"
        ),
        [
            ("frames", "C", 100.0, "Excellent", 2, 0),
            ("sensors", "C", 8.3, "Reject", 4, -2),
        ],
    )


def test_recording_dates_use_utc_regardless_of_session_time_zone(spark, folder_with):
    midnight = EPOCH - EPOCH % (86_400 * SECOND)
    start_times = {
        "eve": midnight - 1,
        "dawn": midnight,
        "ancient": -1,
        "remote": 2**62,
    }
    data_dir = folder_with(
        samples=make_rows(
            "token scene_token timestamp",
            *((s, s, ts) for s, ts in start_times.items()),
        ),
        sensor_data=make_rows("sample_token", *zip(start_times)),
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        days = sorted(analysis.daily_readiness_trend(spark, data_dir).collect())
    assert [
        (str(day.recording_date), day.scene_count, day.trailing_scenes) for day in days
    ] == [
        ("2025-03-02", 1, 1),
        ("2025-03-03", 1, 2),
    ]


def test_scores_are_invariant_to_row_order_partitioning_and_radar_timing(
    spark, messy_dir
):
    dataset = read_parquet(spark, messy_dir)
    shifted_timestamp = F.col("timestamp") + F.when(
        F.col("modality") == "radar", SECOND
    ).otherwise(0)
    perturbed = Dataset.of(
        scenes=dataset.scenes.repartition(2),
        samples=dataset.samples.orderBy(F.desc("token")),
        sensor_data=dataset.sensor_data.withColumn(
            "timestamp", shifted_timestamp
        ).repartition(7),
        annotations=dataset.annotations.coalesce(1),
    )
    expected = sorted(scoring.score_scenes(dataset).collect())
    assert sorted(scoring.score_scenes(perturbed).collect()) == expected
