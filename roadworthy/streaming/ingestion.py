"""Streaming jobs that load the store. Their ``folder`` is the store path, with no other writer."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.dataset import Dataset
from roadworthy.operators import incremental
from roadworthy.operators.ingest import filter_keyframes, validate_rows
from roadworthy.operators.reports import with_band
from roadworthy.operators.scoring import score_scenes
from roadworthy.schemas import FEED_SCHEMAS, FEED_BY_TABLE, STORE_SCHEMAS
from roadworthy.session import map_concurrently
from roadworthy.sources.store import Store
from roadworthy.sources.table import VersionedTable
from roadworthy.streaming.job import StreamJob
from roadworthy.toolkit.frames import union_by_name
from roadworthy.toolkit.scratch import ScratchDir


class SensorIngest(StreamJob):
    """Flatten incoming captures and upsert them into the store's ``sensor_data``."""

    name = "sensor-ingest"
    feeds = ("raw_sample_data",)

    @cached_property
    def target(self) -> VersionedTable:
        """The sensor table. Each record's load order identifies stale versions that arrive late."""
        return Store(self.spark, self.folder).table("sensor_data")

    def prepare(self) -> None:
        Store(self.spark, self.folder).keep_catalogues(self.static, ["raw_sensor"])

    def stream(self, feeds: Dataset) -> DataFrame:
        return filter_keyframes(feeds.raw_sample_data)

    def absorb(self, batch: DataFrame, label: str, scratch: ScratchDir) -> None:
        self.advance(
            self.target,
            validate_rows("sensor_data", batch, self.static),
            label,
            scratch,
        )

    def result(self) -> DataFrame:
        return self.target.read()


class ReadinessScores(StreamJob):
    """Load all four feeds and rescore the affected scenes after each micro-batch."""

    name = "readiness-scores"
    feeds = tuple(FEED_SCHEMAS)

    @cached_property
    def store(self) -> Store:
        """The store, which also holds the score table."""
        return Store(self.spark, self.folder)

    def prepare(self) -> None:
        self.store.keep_catalogues(self.static)

    def stream(self, feeds: Dataset) -> DataFrame:
        # Use a single query so that all feeds share micro-batches and a checkpoint.
        return union_by_name(
            feeds[feed].withColumn("feed", F.lit(feed)) for feed in self.feeds
        )

    def absorb(self, batch: DataFrame, label: str, scratch: ScratchDir) -> None:
        def load_table(table_name: str) -> DataFrame:
            table = self.store.table(table_name)
            feed = FEED_BY_TABLE[table_name]
            rows = batch.where(F.col("feed") == feed).select(*FEED_SCHEMAS[feed].names)
            self.advance(
                table,
                validate_rows(table_name, rows, self.static, self.config),
                label,
                scratch,
            )
            return union_by_name(table.changes(label))

        changes = dict(
            zip(STORE_SCHEMAS, map_concurrently(self.spark, load_table, STORE_SCHEMAS))
        )
        self._refresh_scores(Dataset.of(**changes), label, scratch)

    def _refresh_scores(
        self, changes: Dataset, label: str, scratch: ScratchDir
    ) -> None:
        tables = self.store.read()
        scores = self.store.scores()
        state_label = self.store.state_label(self.config)
        if scores.latest_label() == self.store.state_label(self.config, before=label):
            affected_scenes = scratch.stage(
                incremental.find_affected_scenes(changes, tables.samples)
            )
            rescored = incremental.rescore(
                tables, affected_scenes, scratch, self.config
            )
            scores.patch(state_label, remove=affected_scenes, insert=rescored)
        else:
            scores.replace(score_scenes(tables, self.config), state_label)

    def result(self) -> DataFrame:
        return with_band(self.store.scores().read(), self.config)
