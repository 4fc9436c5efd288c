"""Tests that streaming jobs match the equivalent batch query, regardless of how rows arrive."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from roadworthy.dataset import Dataset
from roadworthy.plans import loads
from roadworthy.plans.exports_sql import INGEST_REJECTS
from roadworthy.sources import table
from roadworthy.sources.parquet import read_parquet
from roadworthy.sources.store import Store
from roadworthy.sources.table import VersionedTable
from roadworthy.streaming import replay, replay_sql
from roadworthy.streaming.corrections import AnnotationValidity, SyncAlerts
from roadworthy.streaming.ingestion import ReadinessScores, SensorIngest
from roadworthy.streaming.monitors import (
    ChannelActivity,
    EarlyCaptures,
    RecordingSessions,
)
from roadworthy.toolkit import joins
from roadworthy.toolkit.scratch import new_output_path, scratch_space
from tests.compare import assert_matches_sql, assert_same_rows
from tests.fleets import SENSORS, make_rows
from tests.plans import recorded_plans, get_downstream_nodes
from tests.running import large_scale_paths, run_jobs_concurrently

STREAMING_JOBS = {
    SensorIngest: (replay.stream_sensor_ingest, replay_sql.SENSOR_INGEST),
    ReadinessScores: (replay.stream_readiness_scores, replay_sql.READINESS_SCORES),
    SyncAlerts: (replay.stream_sync_alerts, replay_sql.SYNC_ALERTS),
    AnnotationValidity: (
        replay.stream_annotation_validity,
        replay_sql.ANNOTATION_VALIDITY,
    ),
    ChannelActivity: (replay.stream_channel_activity, replay_sql.CHANNEL_ACTIVITY),
    RecordingSessions: (
        replay.stream_recording_sessions,
        replay_sql.RECORDING_SESSIONS,
    ),
    EarlyCaptures: (replay.stream_early_captures, replay_sql.EARLY_CAPTURES),
}

parametrize_streaming_jobs = pytest.mark.parametrize(
    "job", STREAMING_JOBS, ids=lambda job: job.name
)


def write_to_landing(job, export, landing_dir, condition):
    for feed in job.feeds:
        export[feed].where(condition).write.parquet(
            f"{landing_dir}/{feed}", mode="append"
        )


@pytest.fixture(scope="module")
def on_realistic_fleet(request, spark, fleet_dir):
    return run_jobs_concurrently(
        request, lambda job: STREAMING_JOBS[job][0](spark, fleet_dir)
    )


@pytest.fixture(scope="module")
def on_empty_feeds(request, spark, worked_dir):
    return run_jobs_concurrently(
        request, lambda job: STREAMING_JOBS[job][0](spark, worked_dir)
    )


@pytest.fixture(scope="module")
def after_mishaps(request, spark, messy_dir):
    """Run each job with out-of-order rows, a quarter of them duplicated, and a retried batch."""
    export = read_parquet(spark, messy_dir)
    bucket = F.pmod(F.hash("row_no"), F.lit(4))

    def run_with_retry(job_class):
        class CrashingJob(job_class):
            def absorb(self, *args):
                super().absorb(*args)
                raise OSError("power cut before the progress was saved")

        landing_dir = new_output_path(spark, "landing")
        job = job_class(spark, Store.copy_of(spark, messy_dir).path, export)
        write_to_landing(job, export, landing_dir, bucket <= 1)
        job.start(landing_dir).awaitTermination()
        write_to_landing(job, export, landing_dir, bucket >= 1)
        with pytest.raises(StreamingQueryException, match="power cut"):
            CrashingJob(spark, job.folder, export).start(landing_dir).awaitTermination()
        job.start(landing_dir).awaitTermination()
        return job

    with large_scale_paths(spark):
        return run_jobs_concurrently(request, run_with_retry)


@parametrize_streaming_jobs
def test_matches_batch_query_on_realistic_fleet(on_realistic_fleet, fleet_dir, job):
    assert_matches_sql(
        on_realistic_fleet[job].result(), STREAMING_JOBS[job][1], fleet_dir
    )


@parametrize_streaming_jobs
def test_matches_batch_query_on_empty_feeds(on_empty_feeds, worked_dir, job):
    assert_matches_sql(on_empty_feeds[job].result(), STREAMING_JOBS[job][1], worked_dir)


@parametrize_streaming_jobs
def test_handles_reordering_duplicates_and_retry(
    spark, after_mishaps, messy_dir, at_scale, job
):
    finished_job = after_mishaps[job].result()
    assert_matches_sql(finished_job.result(), STREAMING_JOBS[job][1], messy_dir)
    if job is ReadinessScores:
        quarantine = Store(spark, finished_job.folder).quarantine
        assert_matches_sql(quarantine.listing(), INGEST_REJECTS, messy_dir)


def test_handles_reversed_deliveries_without_broadcasts(spark, messy_dir, tmp_path):
    export = read_parquet(spark, messy_dir)
    batch_filters = replay.build_batch_filters(export, SyncAlerts.feeds)[::-1]
    with large_scale_paths(spark, nothing_fits=True):
        alerts_df = replay.replay(
            SyncAlerts(spark, str(tmp_path), export), export, batch_filters
        )
        assert_matches_sql(alerts_df, replay_sql.SYNC_ALERTS, messy_dir)


def test_recovers_from_crash_between_table_writes(
    spark, messy_dir, tmp_path, monkeypatch
):
    def fail_write(*args):
        raise OSError("disk full")

    export = read_parquet(spark, messy_dir)
    landing_dir = str(tmp_path / "landing")
    job = AnnotationValidity(spark, str(tmp_path / "job"), export)
    write_to_landing(job, export, landing_dir, F.lit(True))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(VersionedTable, "replace", fail_write)
        job.start(landing_dir, max_files_per_batch=2).awaitTermination()
    assert (len(job.labels.versions()), len(job.counts.versions())) == (1, 0)

    job.start(landing_dir, max_files_per_batch=2).awaitTermination()
    assert_matches_sql(job.result(), replay_sql.ANNOTATION_VALIDITY, messy_dir)


def iter_results_by_delivery(spark, job_class, data_dir, tmp_path, deliveries):
    export = read_parquet(spark, data_dir)
    landing_dir = str(tmp_path / "landing")
    job = job_class(spark, str(tmp_path / "job"), export)
    for delivery in deliveries:
        write_to_landing(job, export, landing_dir, F.col("delivery") == delivery)
        job.start(landing_dir).awaitTermination()
        yield job.result()


def test_correction_retracts_alert(spark, folder_with, tmp_path):
    data_dir = folder_with(
        raw_sensor=SENSORS,
        raw_calibrated_sensor=make_rows(
            "token sensor_token", ("roof", "s0"), ("nose", "s1")
        ),
        raw_sample_data=make_rows(
            "delivery row_no token sample_token calibrated_sensor_token timestamp is_key_frame",
            (1, 1, "sweep", "a1", "roof", 0, True),
            (1, 2, "image", "a1", "nose", 90_000, True),
            (2, 1, "image", "a1", "nose", 60_000, True),
        ),
    )
    before_df, after_df = iter_results_by_delivery(
        spark, SyncAlerts, data_dir, tmp_path, [1, 2]
    )
    assert_same_rows(before_df, [("a1", 90.0, 2, "lidar", "cam_front")])
    assert_same_rows(after_df, [])


@pytest.mark.parametrize(
    "loader", ["at once", "by delivery", "by delivery, with rewrites"]
)
def test_ignores_stale_record_after_batch_load(
    spark, folder_with, tmp_path, monkeypatch, loader
):
    data_dir = folder_with(
        raw_sensor=SENSORS,
        raw_calibrated_sensor=make_rows("token sensor_token", ("roof", "s0")),
        raw_sample_data=make_rows(
            "delivery row_no token calibrated_sensor_token timestamp is_key_frame",
            (1, 1, "t", "roof", 111, True),
            (3, 1, "unrelated", "roof", 333, True),
            (5, 1, "t", "roof", 555, True),
        ),
    )
    results = iter_results_by_delivery(spark, SensorIngest, data_dir, tmp_path, [5, 1])
    next(results)

    full_export = read_parquet(spark, data_dir)
    store = Store(spark, str(tmp_path / "job"))
    export = Dataset(lambda name: full_export[name].where("token != 't'"))
    if "rewrites" in loader:
        monkeypatch.setattr(table, "MIN_PATCHES", 1)
    if loader == "at once":
        loads.load_export(store, export)
    else:
        loads.load_deliveries(store, export, "v1")
    versions = store.table("sensor_data").versions()
    assert any(version.is_rewrite for version in versions) == ("rewrites" in loader)

    final_df = next(results).select("token", "timestamp", "delivery")
    assert_same_rows(final_df, [("t", 555, 5), ("unrelated", 333, 3)])
    assert store.rows("raw_sensor").count() == len(SENSORS)


@pytest.mark.parametrize(
    "broadcast_bytes", [2**20, 2**12], ids=["tokens fit", "tokens don't fit"]
)
def test_batch_scans_target_once_and_filters_before_shuffle(
    spark, messy_dir, at_scale, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    export = read_parquet(spark, messy_dir)
    job = SensorIngest(spark, Store.copy_of(spark, messy_dir).path, export)
    token_col = F.when(F.hash("token") % 20 == 0, F.col("token")).otherwise(
        F.md5("token")
    )
    batch_df = export.raw_sample_data.withColumn("token", token_col)
    with scratch_space(spark) as scratch, recorded_plans(spark) as plans:
        job.absorb(batch_df, "batch-0", scratch)
        assert job.target.changes("batch-0").withdrawn.count() > 0
    (downstream_nodes,) = get_downstream_nodes(plans, "/sensor_data.parquet")
    first = next(
        node for node in downstream_nodes if "Join" in node or "Exchange" in node
    )
    assert "BroadcastHashJoin" in first and ("_bits" in first) == (
        broadcast_bytes < 2**20
    )


def test_late_frame_merges_two_sessions(spark, folder_with, tmp_path):
    frames = [(1, 0), (1, 750_000), (2, 400_000)]
    data_dir = folder_with(
        raw_sample=make_rows(
            "scene_token delivery row_no timestamp",
            *(("A", n, ts, ts) for n, ts in frames),
        )
    )
    split_df, merged_df = iter_results_by_delivery(
        spark, RecordingSessions, data_dir, tmp_path, [1, 2]
    )
    assert_same_rows(split_df, [("A", 0, 0, 1), ("A", 750_000, 750_000, 1)])
    assert_same_rows(merged_df, [("A", 0, 750_000, 3)])
