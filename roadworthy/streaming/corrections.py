"""Streaming jobs that retract earlier results when corrections arrive.

Streaming aggregations do not support retractions. These jobs therefore keep the latest version
of each token in a state table and use it to find the rows that a correction retracts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadworthy.dataset import Dataset
from roadworthy.functions.hits import ANNOTATION_COUNTS, annotation_counts, ghost_ratio
from roadworthy.functions.timing import US_PER_MS, time_span_us
from roadworthy.operators.checks import filter_by_modality
from roadworthy.operators.ingest import filter_keyframes, validate_rows
from roadworthy.schemas import (
    BIGINT,
    DOUBLE,
    LOAD_ORDER_SCHEMA,
    STORE_SCHEMAS,
    STRING,
    build_schema,
)
from roadworthy.sources.table import VersionedTable
from roadworthy.streaming.job import StreamJob
from roadworthy.toolkit.frames import union_by_name
from roadworthy.toolkit.joins import semi_join, prefilter
from roadworthy.toolkit.scratch import ScratchDir

ALERT_SCHEMA = build_schema(
    sample_token=STRING,
    sync_delta_ms=DOUBLE,
    record_count=BIGINT,
    earliest_channel=STRING,
    latest_channel=STRING,
)
CATEGORY_COUNT_SCHEMA = build_schema(
    category_name=STRING, **dict.fromkeys(ANNOTATION_COUNTS, BIGINT)
)


def _build_versioned_schema(table: str, *columns: str) -> StructType:
    projected_schema = StructType(
        [STORE_SCHEMAS[table][name] for name in ("token", *columns)]
    )
    return build_schema(projected_schema, LOAD_ORDER_SCHEMA)


class SyncAlerts(StreamJob):
    """Raise, update and clear alerts for samples whose sensor captures are out of sync."""

    name = "sync-alerts"
    feeds = ("raw_sample_data",)

    @cached_property
    def captures(self) -> VersionedTable:
        """State table with the latest version of each capture."""
        schema = _build_versioned_schema(
            "sensor_data", "sample_token", "channel", "modality", "timestamp"
        )
        return self.table("captures", schema, "token")

    @cached_property
    def alerts(self) -> VersionedTable:
        """Table of open alerts."""
        return self.table("alerts", ALERT_SCHEMA, "sample_token")

    def stream(self, feeds: Dataset) -> DataFrame:
        return filter_keyframes(feeds.raw_sample_data)

    def absorb(self, batch_df: DataFrame, label: str, scratch: ScratchDir) -> None:
        self.advance(
            self.captures,
            validate_rows("sensor_data", batch_df, self.static),
            label,
            scratch,
        )
        changes_df = union_by_name(self.captures.changes(label))
        affected_samples_df = scratch.stage(
            changes_df.select("sample_token").distinct()
        )

        captures_df = filter_by_modality(
            self.captures.read(), self.config.sync_modalities
        )
        captures_df = captures_df.where(F.col("timestamp").isNotNull())
        # The prefilter keeps all or none of a sample's records, so aggregating before the join is safe.
        new_alerts_df = semi_join(
            self._alerts_for(prefilter(captures_df, affected_samples_df)),
            affected_samples_df,
        )
        stale_alerts_df = semi_join(self.alerts.read(before=label), affected_samples_df)
        self.alerts.patch(label, remove=stale_alerts_df, insert=new_alerts_df)

    def _alerts_for(self, captures_df: DataFrame) -> DataFrame:
        timestamp = F.col("timestamp")

        def first_channel_by(sort_key: Column) -> Column:
            return F.min_by("channel", F.struct(sort_key, "token"))

        return (
            captures_df.groupBy("sample_token")
            .agg(
                (time_span_us(timestamp) / US_PER_MS).alias("sync_delta_ms"),
                F.count("*").alias("record_count"),
                first_channel_by(timestamp).alias("earliest_channel"),
                # Bitwise NOT reverses the sort order like negation, but cannot overflow.
                first_channel_by(F.bitwise_not(timestamp)).alias("latest_channel"),
            )
            .where(F.col("sync_delta_ms") > self.config.sync_threshold_ms)
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class AnnotationValidity(StreamJob):
    """Maintain total, valid and ghost annotation counts per category."""

    name = "annotation-validity"
    feeds = ("raw_sample_annotation",)

    @cached_property
    def labels(self) -> VersionedTable:
        """State table with the latest version of each annotation."""
        columns = ("category_name", "num_lidar_pts", "num_radar_pts", "valid_flag")
        return self.table(
            "labels", _build_versioned_schema("annotations", *columns), "token"
        )

    @cached_property
    def counts(self) -> VersionedTable:
        """Table of annotation counts per category."""
        return self.table("category_counts", CATEGORY_COUNT_SCHEMA, "category_name")

    def stream(self, feeds: Dataset) -> DataFrame:
        return feeds.raw_sample_annotation

    def absorb(self, batch_df: DataFrame, label: str, scratch: ScratchDir) -> None:
        def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
            signed_counts = [
                (count * sign).alias(name)
                for name, count in annotation_counts().items()
            ]
            return df.groupBy("category_name").agg(*signed_counts)

        validated_feed = validate_rows(
            "annotations", batch_df, self.static, self.config
        )
        self.advance(self.labels, validated_feed, label, scratch)
        added_df, retracted_df = self.labels.changes(label)
        updated_counts_df = (
            union_by_name(
                [
                    self.counts.read(before=label),
                    compute_deltas(added_df, 1),
                    compute_deltas(retracted_df, -1),
                ]
            )
            .groupBy("category_name")
            .agg(*(F.sum(name).alias(name) for name in ANNOTATION_COUNTS))
            .where(F.col("total_annotations") > 0)
        )
        self.counts.replace(updated_counts_df, label)

    def result(self) -> DataFrame:
        return self.counts.read().withColumn("ghost_ratio", ghost_ratio())
