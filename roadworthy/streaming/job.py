"""Base class for streaming jobs: file sources, checkpointing and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.dataset import Dataset
from roadworthy.operators.ingest import ValidatedFeed
from roadworthy.operators.merge import get_changes_from_candidates
from roadworthy.schemas import FEED_SCHEMAS
from roadworthy.session import session_settings, run_concurrently
from roadworthy.sources.quarantine import Quarantine
from roadworthy.sources.table import VersionedTable
from roadworthy.toolkit.files import PARQUET_CODEC
from roadworthy.toolkit.scratch import ScratchDir, scratch_space

# State is never evicted, so store it off-heap. Session settings override these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A job that streams feeds from a landing directory with one Parquet subdirectory per feed.

    Its tables and checkpoint are both stored under ``folder``. After a failure, Spark retries the
    unfinished micro-batch. Writes are idempotent: each carries the batch's label, and a table
    skips labels it has already committed.

    Args:
        static: The non-streaming tables, such as lookup tables.
    """

    name: ClassVar[str]
    feeds: ClassVar[tuple[str, ...]]
    stateful: ClassVar[bool] = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        static: Dataset,
        config: ScoringConfig = DEFAULT,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.static = static
        self.config = config

    @abstractmethod
    def stream(self, feeds: Dataset) -> DataFrame:
        """Build the job's streaming DataFrame."""

    @abstractmethod
    def absorb(self, batch: DataFrame, label: str, scratch: ScratchDir) -> None:
        """Apply one micro-batch of ``stream`` to the job's tables.

        Every action recomputes the batch, so stage it before reading it more than once.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def prepare(self) -> None:
        """Run setup once per start, before the first micro-batch."""

    def start(
        self,
        landing: str,
        interval: str | None = None,
        max_files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise
        it stops after processing the available files. ``state_partitions`` applies only to the
        first start of a stateful job, and defaults to the session's shuffle partitions.
        """

        def read_feed(feed: str) -> DataFrame:
            reader = self.spark.readStream.schema(FEED_SCHEMAS[feed])
            if max_files_per_batch:
                reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
            return reader.parquet(f"{landing}/{feed}")

        self.prepare()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with session_settings(self.spark, self._state_settings(state_partitions)):
            return (
                self.stream(Dataset(read_feed))
                .writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.folder}/_progress/{self.name}")
                .foreachBatch(self._absorb_labelled)
                .trigger(**trigger)
                .start()
            )

    def _state_settings(self, num_partitions: int | None) -> dict[str, str]:
        if not self.stateful:
            return {}
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_SETTINGS.items()
        }
        if num_partitions:
            settings["spark.sql.shuffle.partitions"] = str(num_partitions)
        return settings

    def _absorb_labelled(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_space(self.spark, PARQUET_CODEC) as scratch:
            self.absorb(batch, f"{self.name}-{batch_id}", scratch)

    def table(self, name: str, schema: StructType, *key: str) -> VersionedTable:
        """Return a versioned table stored under the job's ``folder``."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, key)

    def advance(
        self,
        table: VersionedTable,
        feed: ValidatedFeed,
        label: str,
        scratch: ScratchDir,
    ) -> None:
        """Quarantine rejected rows and upsert accepted rows that are newer than the stored ones."""
        feed = ValidatedFeed(feed.table, scratch.stage(feed.rows))
        quarantine = Quarantine(self.spark, f"{self.folder}/quarantine")

        def upsert_newer_rows() -> None:
            if not table.has(label):
                accepted = feed.accepted.select(*table.schema.names)
                candidates = table.likely(accepted.select("token"))
                table.exchange(
                    label,
                    get_changes_from_candidates(
                        candidates, accepted, scratch, only_newer=True
                    ),
                )
            table.settle()

        run_concurrently(
            self.spark,
            upsert_newer_rows,
            lambda: quarantine.add(feed.feed, feed.rejected),
        )
