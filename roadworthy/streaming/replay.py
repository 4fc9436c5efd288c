"""Backfill the streaming jobs from an existing export.

The export's deliveries are written to a landing directory in a few batches. After each batch, the
job resumes from its checkpoint, processes the new files and stops, as it would on a schedule.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.dataset import Dataset
from roadworthy.operators.history import get_distinct_deliveries
from roadworthy.session import map_concurrently
from roadworthy.sources.parquet import read_parquet
from roadworthy.sources.store import Store
from roadworthy.streaming.corrections import AnnotationValidity, SyncAlerts
from roadworthy.streaming.ingestion import ReadinessScores, SensorIngest
from roadworthy.streaming.job import StreamJob
from roadworthy.streaming.monitors import (
    ChannelActivity,
    EarlyCaptures,
    RecordingSessions,
)
from roadworthy.toolkit.files import PARQUET_CODEC
from roadworthy.toolkit.joins import estimate_bytes
from roadworthy.toolkit.scratch import new_output_path, scratch_space

NUM_REPLAY_BATCHES = 3
# Every micro-batch checkpoints every state partition, so small exports should use few partitions.
BYTES_PER_STATE_PARTITION = 32 * 1024 * 1024


def build_batch_filters(
    export: Dataset, feeds: Sequence[str], max_batches: int = NUM_REPLAY_BATCHES
) -> list[Column]:
    """Build filters that split all feed rows into up to ``max_batches`` ranges of deliveries."""
    quantiles = [i / max_batches for i in range(1, max_batches)]
    bounds = sorted(
        {
            *get_distinct_deliveries(export, feeds).approxQuantile(
                "delivery", quantiles, 0.001
            )
        }
    )
    batch_index = sum(
        ((F.col("delivery") > bound).cast("int") for bound in bounds), F.lit(0)
    )
    return [batch_index == i for i in range(len(bounds) + 1)]


def replay(
    job: StreamJob, export: Dataset, batch_filters: Sequence[Column] | None = None
) -> DataFrame:
    """Replay an export through a job, one batch per filter, and return the job's result."""
    spark = job.spark
    total_bytes = sum(estimate_bytes(export[feed]) for feed in job.feeds)
    target_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // BYTES_PER_STATE_PARTITION
    )
    num_partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    with scratch_space(spark) as landing:

        def write_batch(batch_filter: Column, feed: str) -> None:
            writer = (
                export[feed]
                .where(batch_filter)
                .write.option("compression", PARQUET_CODEC)
            )
            writer.parquet(f"{landing.path}/{feed}", mode="append")

        for batch_filter in batch_filters or build_batch_filters(export, job.feeds):
            map_concurrently(spark, partial(write_batch, batch_filter), job.feeds)
            job.start(landing.path, state_partitions=num_partitions).awaitTermination()
    return job.result()


def _backfill(
    job_class: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    export = read_parquet(spark, data_dir)
    loads_store = job_class in (SensorIngest, ReadinessScores)
    output_dir = (
        Store.copy_of(spark, data_dir).path
        if loads_store
        else new_output_path(spark, job_class.name)
    )
    return replay(job_class(spark, output_dir, export, config), export)


def stream_sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captures into a copy of the stored sensor table, and return that table."""
    return _backfill(SensorIngest, spark, data_dir)


def stream_readiness_scores(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Stream all four feeds into a copy of the store, and return its final scores."""
    return _backfill(ReadinessScores, spark, data_dir, config)


def stream_sync_alerts(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Stream the captures, and return the sync alerts that remain open."""
    return _backfill(SyncAlerts, spark, data_dir, config)


def stream_annotation_validity(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Stream the annotations and their corrections, and return the counts per category."""
    return _backfill(AnnotationValidity, spark, data_dir, config)


def stream_channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captures, and return the counts per channel and minute of event time."""
    return _backfill(ChannelActivity, spark, data_dir)


def stream_recording_sessions(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Stream the keyframes, and return the continuous recording sessions."""
    return _backfill(RecordingSessions, spark, data_dir, config)


def stream_early_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream samples and captures, and return the samples whose captures arrived first."""
    return _backfill(EarlyCaptures, spark, data_dir)
