"""Streaming jobs that monitor raw uploads. Corrections are additive and never retract rows."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.dataset import Dataset
from roadworthy.functions.timing import US_PER_MINUTE
from roadworthy.operators.ingest import filter_keyframes, with_sensor
from roadworthy.operators.merge import merge_aggregates
from roadworthy.operators.timeline import merge_intervals
from roadworthy.schemas import BIGINT, LOAD_ORDER, STRING, build_schema
from roadworthy.sources.table import VersionedTable
from roadworthy.streaming.job import StreamJob
from roadworthy.streaming.repeats import (
    SEEN_ROWS_SCHEMA,
    deduplicate_stream,
    deduplicate_batch,
)
from roadworthy.toolkit.frames import union_by_name
from roadworthy.toolkit.joins import lookup_join, prefilter
from roadworthy.toolkit.scratch import ScratchDir

WINDOW_SCHEMA = build_schema(
    window_start=BIGINT,
    channel=STRING,
    captures=BIGINT,
    keyframes=BIGINT,
    first_timestamp=BIGINT,
    last_timestamp=BIGINT,
)
INTERVAL_SCHEMA = build_schema(
    scene_token=STRING, start_timestamp=BIGINT, end_timestamp=BIGINT, frame_count=BIGINT
)
ARRIVAL_SCHEMA = build_schema(
    sample_token=STRING,
    first_capture_delivery=BIGINT,
    sample_delivery=BIGINT,
    capture_rows=BIGINT,
)


class ChannelActivity(StreamJob):
    """Count captures per channel in one-minute event-time windows to detect channel outages."""

    name = "channel-activity"
    feeds = ("raw_sample_data",)

    @cached_property
    def windows(self) -> VersionedTable:
        """The activity table, with one row per minute and channel."""
        return self.table("channel_activity", WINDOW_SCHEMA, "window_start", "channel")

    def stream(self, feeds: Dataset) -> DataFrame:
        captures = feeds.raw_sample_data.where(F.col("timestamp").isNotNull())
        return captures.select(
            *LOAD_ORDER, "calibrated_sensor_token", "timestamp", "is_key_frame"
        )

    def absorb(self, batch: DataFrame, label: str, scratch: ScratchDir) -> None:
        timestamp = F.col("timestamp")
        window_start = (timestamp - F.pmod(timestamp, F.lit(US_PER_MINUTE))).alias(
            "window_start"
        )
        batch = scratch.stage(batch)
        seen_table = self.table(
            "channel_activity_seen", SEEN_ROWS_SCHEMA, "delivery", "word"
        )
        new_captures = (
            with_sensor(deduplicate_batch(batch, seen_table, label), self.static)
            .where(~F.col("unknown_sensor"))
            .select(
                window_start,
                "channel",
                F.lit(1).alias("captures"),
                F.col("is_key_frame").eqNullSafe(True).cast("int").alias("keyframes"),
                timestamp.alias("first_timestamp"),
                timestamp.alias("last_timestamp"),
            )
        )
        updated = merge_aggregates(
            prefilter(
                self.windows.read(before=label), batch.select(window_start).distinct()
            ),
            new_captures,
            ["window_start", "channel"],
            captures=F.sum,
            keyframes=F.sum,
            first_timestamp=F.min,
            last_timestamp=F.max,
        )
        self.windows.patch(label, upsert=updated)

    def result(self) -> DataFrame:
        return self.windows.read()


class RecordingSessions(StreamJob):
    """Sessionize keyframes into continuous recordings. A late frame can merge two sessions.

    Spark's session windows would require a watermark and would put a whole scene in one task.
    """

    name = "recording-sessions"
    feeds = ("raw_sample",)
    stateful = True

    @cached_property
    def stretches(self) -> VersionedTable:
        """The session table, with one row per recording session."""
        return self.table(
            "recording_sessions", INTERVAL_SCHEMA, "scene_token", "start_timestamp"
        )

    def stream(self, feeds: Dataset) -> DataFrame:
        key_columns = ["scene_token", "timestamp"]
        return deduplicate_stream(
            feeds.raw_sample.dropna(subset=key_columns), *key_columns
        )

    def absorb(self, batch: DataFrame, label: str, scratch: ScratchDir) -> None:
        keyframes = scratch.stage(batch)
        intervals = keyframes.select("scene_token", "timestamp", "timestamp", F.lit(1))
        scenes = keyframes.select("scene_token").distinct()
        existing = lookup_join(
            self.stretches.read(before=label), scenes, ["scene_token"], measure=True
        )
        merged = merge_intervals(
            union_by_name([existing, intervals.toDF(*INTERVAL_SCHEMA.names)]),
            self.config,
        )
        self.stretches.patch(label, remove=existing, insert=merged)

    def result(self) -> DataFrame:
        return self.stretches.read()


class EarlyCaptures(StreamJob):
    """Track keyframes that were delivered before their sample: ``waiting``, then ``resolved``.

    The two feeds are unioned and aggregated. A stream-stream join would keep all captures of a
    replayed sample under a single state key.
    """

    name = "early-captures"
    feeds = ("raw_sample", "raw_sample_data")

    @cached_property
    def arrivals(self) -> VersionedTable:
        """The first sample delivery and first capture delivery of each sample not yet stored."""
        return self.table("arrivals", ARRIVAL_SCHEMA, "sample_token")

    def stream(self, feeds: Dataset) -> DataFrame:
        captures = filter_keyframes(feeds.raw_sample_data).select(
            "sample_token", *LOAD_ORDER
        )
        samples = feeds.raw_sample.select(
            F.col("token").alias("sample_token"),
            F.col("delivery").alias("sample_delivery"),
        )
        return union_by_name([captures, samples]).dropna(subset="sample_token")

    def absorb(self, batch: DataFrame, label: str, scratch: ScratchDir) -> None:
        batch = scratch.stage(batch)
        is_sample = F.col("sample_delivery").isNotNull()
        seen_table = self.table("arrivals_seen", SEEN_ROWS_SCHEMA, "delivery", "word")
        captures = deduplicate_batch(
            batch.where(~is_sample), seen_table, label
        ).withColumns(
            {"first_capture_delivery": F.col("delivery"), "capture_rows": F.lit(1)}
        )
        updated = merge_aggregates(
            prefilter(
                self.arrivals.read(before=label),
                batch.select("sample_token").distinct(),
            ),
            union_by_name([captures, batch.where(is_sample)]),
            ["sample_token"],
            first_capture_delivery=F.min,
            sample_delivery=F.min,
            capture_rows=F.sum,
        )
        stored_samples = self.static.samples.select(
            F.col("token").alias("sample_token")
        )
        self.arrivals.patch(
            label, upsert=updated.join(stored_samples, "sample_token", "left_anti")
        )

    def result(self) -> DataFrame:
        sample_delivery = F.col("sample_delivery")
        capture_delivery = F.col("first_capture_delivery")
        status = F.when(sample_delivery.isNull(), "waiting").when(
            sample_delivery > capture_delivery, "resolved"
        )
        return (
            self.arrivals.read()
            .select(
                "sample_token",
                status.alias("status"),
                capture_delivery,
                sample_delivery,
                "capture_rows",
            )
            .dropna(subset=["status", "capture_rows"])
        )
