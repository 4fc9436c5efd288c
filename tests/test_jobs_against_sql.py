"""Compare every batch job that can be expressed in SQL with its reference query."""

import pytest

from roadworthy.plans import (
    analysis,
    analysis_sql,
    audits,
    audits_sql,
    curation,
    curation_sql,
    exports,
    exports_sql,
    extensions,
    extensions_sql,
    loads,
    loads_sql,
    reporting,
    reporting_sql,
    runs,
    runs_sql,
    scores,
    scores_sql,
    tuning,
    tuning_sql,
    validation,
    validation_sql,
)
from roadworthy.toolkit.scratch import checkpoint
from tests.compare import assert_matches_sql
from tests.running import large_scale_paths, run_jobs_concurrently

REFERENCE_SQL_BY_JOB = {
    runs.ingest_and_score: runs_sql.INGEST_AND_SCORE,
    runs.first_load_and_score: runs_sql.FIRST_LOAD_AND_SCORE,
    runs.incremental_rescore: runs_sql.INCREMENTAL_RESCORE,
    runs.score_history: runs_sql.SCORE_HISTORY,
    runs.delivery_change_log: runs_sql.DELIVERY_CHANGE_LOG,
    curation.publish_ready_scenes: curation_sql.PUBLISH_READY_SCENES,
    curation.repair_and_rescore: curation_sql.REPAIR_AND_RESCORE,
    exports.read_metadata: exports_sql.READ_METADATA,
    exports.flatten_scenes: exports_sql.FLATTEN_SCENES,
    exports.flatten_samples: exports_sql.FLATTEN_SAMPLES,
    exports.flatten_sensor_data: exports_sql.FLATTEN_SENSOR_DATA,
    exports.flatten_annotations: exports_sql.FLATTEN_ANNOTATIONS,
    exports.keyframe_filter: exports_sql.KEYFRAME_FILTER,
    exports.annotation_flags: exports_sql.ANNOTATION_FLAGS,
    exports.ingest_rejects: exports_sql.INGEST_REJECTS,
    loads.create_tables: loads_sql.TABLE_SIZES,
    loads.scan_table: loads_sql.SCENE_OF_EACH_SAMPLE,
    loads.upsert_scenes: loads_sql.UPSERT_SCENES,
    loads.upsert_samples: loads_sql.UPSERT_SAMPLES,
    loads.upsert_sensor_data: loads_sql.UPSERT_SENSOR_DATA,
    loads.upsert_annotations: loads_sql.UPSERT_ANNOTATIONS,
    loads.load_all: loads_sql.CONTROL_TOTALS,
    loads.load_store: loads_sql.LOAD_STORE,
    loads.resume_interrupted_load: loads_sql.CONTROL_TOTALS,
    validation.validate_store: validation_sql.VALIDATE_STORE,
    validation.check_frame_completeness: validation_sql.CHECK_FRAME_COMPLETENESS,
    validation.check_timestamp_alignment: validation_sql.CHECK_TIMESTAMP_ALIGNMENT,
    validation.check_annotation_validity: validation_sql.CHECK_ANNOTATION_VALIDITY,
    validation.sync_all_sensors: validation_sql.SYNC_ALL_SENSORS,
    validation.modality_filter: validation_sql.MODALITY_FILTER,
    validation.scene_samples: validation_sql.SCENE_SAMPLES,
    validation.attach_scene: validation_sql.ATTACH_SCENE,
    validation.sync_with_scene: validation_sql.SYNC_WITH_SCENE,
    scores.readiness_score: scores_sql.READINESS_SCORE,
    scores.sensor_coverage: scores_sql.SENSOR_COVERAGE,
    scores.frame_completeness: scores_sql.FRAME_COMPLETENESS,
    scores.timestamp_alignment: scores_sql.TIMESTAMP_ALIGNMENT,
    scores.timestamp_alignment_per_sample: scores_sql.TIMESTAMP_ALIGNMENT_PER_SAMPLE,
    scores.annotation_validity: scores_sql.ANNOTATION_VALIDITY,
    scores.scene_diversity: scores_sql.SCENE_DIVERSITY,
    scores.merge_dimensions: scores_sql.MERGE_DIMENSIONS,
    reporting.dashboard_report: reporting_sql.DASHBOARD_REPORT,
    reporting.ranked_scores: reporting_sql.RANKED_SCORES,
    reporting.leaderboard: reporting_sql.LEADERBOARD,
    reporting.scene_detail: reporting_sql.SCENE_DETAIL,
    reporting.scene_drilldown: reporting_sql.SCENE_DRILLDOWN,
    reporting.subscore_breakdown: reporting_sql.SUBSCORE_BREAKDOWN,
    reporting.annotation_quality: reporting_sql.ANNOTATION_QUALITY,
    reporting.dataset_overview: reporting_sql.DATASET_OVERVIEW,
    reporting.dimension_ranges: reporting_sql.DIMENSION_RANGES,
    reporting.label_scenes: reporting_sql.LABEL_SCENES,
    reporting.readiness_band: reporting_sql.READINESS_BAND,
    analysis.reweighted_scores: analysis_sql.REWEIGHTED_SCORES,
    analysis.score_loss_attribution: analysis_sql.SCORE_LOSS_ATTRIBUTION,
    analysis.dimension_influence: analysis_sql.DIMENSION_INFLUENCE,
    analysis.log_readiness: analysis_sql.LOG_READINESS,
    analysis.daily_readiness_trend: analysis_sql.DAILY_READINESS_TREND,
    analysis.score_outcome_validation: analysis_sql.SCORE_OUTCOME_VALIDATION,
    audits.orphan_audit: audits_sql.ORPHAN_AUDIT,
    audits.missing_dimension_audit: audits_sql.MISSING_DIMENSION_AUDIT,
    audits.scene_header_audit: audits_sql.SCENE_HEADER_AUDIT,
    audits.sample_chain_walk: audits_sql.SAMPLE_CHAIN_WALK,
    audits.sample_chain_segments: audits_sql.SAMPLE_CHAIN_SEGMENTS,
    audits.dropped_frame_gaps: audits_sql.DROPPED_FRAME_GAPS,
    audits.out_of_sync_runs: audits_sql.OUT_OF_SYNC_RUNS,
    audits.misfiled_captures: audits_sql.MISFILED_CAPTURES,
    audits.channel_counts: audits_sql.CHANNEL_COUNTS,
    audits.sample_channel_audit: audits_sql.SAMPLE_CHANNEL_AUDIT,
    audits.channel_outages: audits_sql.CHANNEL_OUTAGES,
    audits.ghost_breakdown: audits_sql.GHOST_BREAKDOWN,
    audits.ghost_tracks: audits_sql.GHOST_TRACKS,
    tuning.sync_delta_profile: tuning_sql.SYNC_DELTA_PROFILE,
    tuning.sync_threshold_sweep: tuning_sql.SYNC_THRESHOLD_SWEEP,
    tuning.clipped_sync_threshold: tuning_sql.CLIPPED_SYNC_THRESHOLD,
    tuning.compare_sync_designs: tuning_sql.COMPARE_SYNC_DESIGNS,
    tuning.lidar_threshold_sweep: tuning_sql.LIDAR_THRESHOLD_SWEEP,
    extensions.median_offset_sync: extensions_sql.MEDIAN_OFFSET_SYNC,
    extensions.clock_drift_fit: extensions_sql.CLOCK_DRIFT_FIT,
    extensions.rarity_weighted_diversity: extensions_sql.RARITY_WEIGHTED_DIVERSITY,
    extensions.radar_quality: extensions_sql.RADAR_QUALITY,
    extensions.extended_readiness_score: extensions_sql.EXTENDED_READINESS_SCORE,
}

# Jobs that check a table's size before broadcasting it and need a fallback if it is too large.
MEASURING_JOBS = [
    runs.incremental_rescore,
    runs.score_history,
    runs.delivery_change_log,
    exports.ingest_rejects,
    loads.upsert_annotations,
    loads.load_store,
    curation.publish_ready_scenes,
    audits.misfiled_captures,
    extensions.rarity_weighted_diversity,
]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def compute_job_results(request, spark, data_dir):
    return run_jobs_concurrently(request, lambda job: checkpoint(job(spark, data_dir)))


@pytest.fixture(scope="module")
def on_realistic_fleet(request, spark, fleet_dir):
    return compute_job_results(request, spark, fleet_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return compute_job_results(request, spark, empty_dir)


@pytest.fixture(scope="module")
def on_messy_fleet(request, spark, messy_dir):
    with large_scale_paths(spark):
        return compute_job_results(request, spark, messy_dir)


@pytest.fixture(scope="module")
def without_broadcasts(request, spark, messy_dir):
    with large_scale_paths(spark, nothing_fits=True):
        return compute_job_results(request, spark, messy_dir)


@parametrize_jobs(REFERENCE_SQL_BY_JOB)
def test_realistic_fleet(on_realistic_fleet, fleet_dir, job):
    assert_matches_sql(
        on_realistic_fleet[job].result(), REFERENCE_SQL_BY_JOB[job], fleet_dir
    )


@parametrize_jobs(REFERENCE_SQL_BY_JOB)
def test_empty_tables(on_empty_tables, empty_dir, job):
    assert_matches_sql(
        on_empty_tables[job].result(), REFERENCE_SQL_BY_JOB[job], empty_dir
    )


@parametrize_jobs(REFERENCE_SQL_BY_JOB)
def test_messy_fleet_at_scale(on_messy_fleet, messy_dir, job):
    assert_matches_sql(
        on_messy_fleet[job].result(), REFERENCE_SQL_BY_JOB[job], messy_dir
    )


@parametrize_jobs(MEASURING_JOBS)
def test_messy_fleet_without_broadcasts(without_broadcasts, messy_dir, job):
    assert_matches_sql(
        without_broadcasts[job].result(), REFERENCE_SQL_BY_JOB[job], messy_dir
    )
