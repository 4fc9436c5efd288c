"""Jobs that load an export into the store.

Loads are full-row upserts keyed on token: the latest accepted row replaces the stored row, and no
rows are deleted. Loading the same export is therefore idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from hashlib import sha256
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.dataset import Dataset
from roadworthy.operators import history, ingest, merge
from roadworthy.operators.ingest import ValidatedFeed
from roadworthy.schemas import STORE_SCHEMAS
from roadworthy.session import map_concurrently, run_concurrently
from roadworthy.sources.parquet import read_parquet
from roadworthy.sources.store import Store, open_dataset
from roadworthy.sources.table import REWRITE_SHARE, VersionedTable
from roadworthy.toolkit.files import PARQUET_CODEC
from roadworthy.toolkit.frames import union_by_name
from roadworthy.toolkit.joins import estimate_bytes
from roadworthy.toolkit.scratch import (
    ScratchDir,
    checkpoint,
    new_output_path,
    scratch_space,
)

log = logging.getLogger(__name__)

# Limit for incremental loads, which need a separate write for each delivery.
MAX_DELIVERIES = 10_000


class LoadStopped(Exception):
    """Raised when a load is stopped on request. Rerun the load to resume it."""


def stage_feeds(
    export: Dataset,
    scratch: ScratchDir,
    config: ScoringConfig,
    tables: Sequence[str] = tuple(STORE_SCHEMAS),
) -> list[ValidatedFeed]:
    """Parse, flatten and validate the feeds, and stage the results for reuse downstream."""

    def stage_feed(table: str) -> ValidatedFeed:
        return ValidatedFeed(
            table, scratch.stage(ingest.validate_feed(table, export, config).rows)
        )

    return map_concurrently(scratch.spark, stage_feed, tables)


def apply_feeds(
    store: Store,
    feeds: list[ValidatedFeed],
    scratch: ScratchDir,
    patch_label: str | None = None,
) -> list[DataFrame]:
    """Quarantine rejected rows and upsert accepted rows into their target tables.

    No data is written to a table with no accepted rows. A table is patched if its feed is small
    relative to its size or if ``patch_label`` is given. Otherwise it is fully rewritten.

    Returns a lazily evaluated DataFrame of distinct accepted tokens for each feed.
    """

    def upsert_feed(feed: ValidatedFeed) -> DataFrame:
        table = store.table(feed.table)
        target_df = table.read()
        if feed.accepted.isEmpty():
            table.create()
        elif patch_label or estimate_bytes(feed.rows) < REWRITE_SHARE * estimate_bytes(
            target_df
        ):
            table.exchange(
                patch_label, merge.changes(target_df, feed.accepted, scratch)
            )
            table.settle()
        else:
            upsert_plan = merge.plan_upsert(target_df, feed.accepted)
            table.replace(upsert_plan.rows)
            return upsert_plan.sent
        return feed.accepted.select("token").distinct()

    return _run_with_quarantine(store, upsert_feed, feeds)


def _run_with_quarantine(
    store: Store, step: Callable, feeds: list[ValidatedFeed]
) -> list:
    """Return the result of ``step`` for each feed, quarantining rejected rows concurrently."""
    quarantine_tasks = (
        partial(store.quarantine.add, feed.feed, feed.rejected) for feed in feeds
    )
    step_tasks = [partial(step, feed) for feed in feeds]
    return run_concurrently(store.spark, *step_tasks, *quarantine_tasks)[
        : len(step_tasks)
    ]


def load_export(
    store: Store,
    export: Dataset,
    config: ScoringConfig = DEFAULT,
    strict: bool = False,
    tables: Sequence[str] = tuple(STORE_SCHEMAS),
) -> None:
    """Load all deliveries in a single batch, creating any missing tables.

    In ``strict`` mode, any rejected row raises ``RejectedRowsError`` before anything is written.
    """
    if strict:
        ingest.require_no_rejected_rows(
            ingest.validate_feed(table, export, config) for table in tables
        )
    with scratch_space(store.spark, PARQUET_CODEC) as scratch:
        apply_feeds(store, stage_feeds(export, scratch, config, tables), scratch)


class Deliveries(NamedTuple):
    """The deliveries a run loaded, and those it skipped because they were already loaded."""

    loaded: list[int]
    skipped: list[int]


class _Backlog(NamedTuple):
    """Load state for one table: all delivery labels, plus ``pending`` deliveries and their rows."""

    table: VersionedTable
    labels: dict[int, str]
    pending: list[int]
    rows: DataFrame | None


def load_deliveries(
    store: Store,
    export: Dataset,
    name: str,
    config: ScoringConfig = DEFAULT,
    should_stop: Callable[[int, str], bool] = lambda delivery, table: False,
) -> Deliveries:
    """Load deliveries incrementally, writing only changes and skipping those already loaded.

    Progress is committed in the same write as the rows, keyed by the export's ``name`` and a
    cumulative content hash, so a run that fails at any point can be resumed by rerunning it.
    If the export has changed, or another load ran in between, the export is reloaded in full.

    ``should_stop`` is called before each delivery of each table, e.g. to enforce a maintenance
    window. If it returns True, in-flight writes finish and ``LoadStopped`` is raised.
    """
    # Make labels unique per run: a table accepts each only once, but content may need reloading.
    run_id = uuid4().hex[:8]
    with scratch_space(store.spark, PARQUET_CODEC) as scratch:

        def build_backlog(feed: ValidatedFeed) -> _Backlog:
            table = store.table(feed.table)
            labels = _compute_delivery_labels(feed.accepted, name)
            offset_by_label = {
                label: offset for offset, label in enumerate(labels.values(), start=1)
            }
            last_label = (table.latest_label() or "").rpartition(".")[0]
            pending = list(labels)[offset_by_label.get(last_label, 0) :]
            if not pending:
                return _Backlog(table, labels, pending, None)
            pending_df = feed.accepted.where(F.col("delivery") >= pending[0])
            pending_df = scratch.stage(
                merge.get_latest_per_delivery(table.read(), pending_df, scratch),
                "delivery",
            )
            return _Backlog(table, labels, pending, pending_df)

        def write_delivery(delivery: int, table_name: str) -> None:
            if should_stop(delivery, table_name):
                raise LoadStopped(f"stopped before delivery {delivery} of {table_name}")
            table, labels, pending, pending_df = backlogs[table_name]
            if delivery in pending:
                pending_df = pending_df.where(F.col("delivery") == delivery)
                table.patch(
                    f"{labels[delivery]}.{run_id}",
                    upsert=pending_df,
                    replaces=F.col("replaces"),
                )

        feeds = stage_feeds(export, scratch, config)
        store.create()
        backlogs = dict(
            zip(STORE_SCHEMAS, _run_with_quarantine(store, build_backlog, feeds))
        )
        pending_deliveries = sorted(
            {delivery for backlog in backlogs.values() for delivery in backlog.pending}
        )
        for delivery in pending_deliveries:
            map_concurrently(
                store.spark, partial(write_delivery, delivery), STORE_SCHEMAS
            )

    map_concurrently(
        store.spark, lambda backlog: backlog.table.settle(), backlogs.values()
    )
    all_deliveries = {
        delivery for backlog in backlogs.values() for delivery in backlog.labels
    }
    return Deliveries(
        pending_deliveries, sorted(all_deliveries.difference(pending_deliveries))
    )


def _compute_delivery_labels(accepted_df: DataFrame, name: str) -> dict[int, str]:
    """Label each delivery, in ascending order, with a hash of all rows up to and including it."""
    # xxhash64 ignores nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(
        *accepted_df.columns, *map(F.isnull, accepted_df.columns)
    ).cast("decimal(28)")
    delivery_stats = accepted_df.groupBy("delivery").agg(F.count("*"), F.sum(row_hash))
    delivery_stats = delivery_stats.orderBy("delivery").take(MAX_DELIVERIES + 1)
    if len(delivery_stats) > MAX_DELIVERIES:
        raise ValueError(
            f"more than {MAX_DELIVERIES} deliveries; load them all at once instead"
        )
    labels, cumulative_hash = {}, sha256()
    for delivery, *stats in delivery_stats:
        cumulative_hash.update(repr(stats).encode())
        labels[delivery] = (
            f"{name}-delivery-{delivery}-{cumulative_hash.hexdigest()[:16]}"
        )
    return labels


def _upsert(
    spark: SparkSession, data_dir: str, table: str, config: ScoringConfig
) -> DataFrame:
    store = Store.copy_of(spark, data_dir)
    load_export(store, read_parquet(spark, data_dir), config, tables=[table])
    return store.rows(table)


def upsert_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scene headers by token and return the resulting table."""
    return _upsert(spark, data_dir, "scenes", DEFAULT)


def upsert_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert samples by token and return the resulting table."""
    return _upsert(spark, data_dir, "samples", DEFAULT)


def upsert_sensor_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and upsert keyframe captures, and return the resulting table."""
    return _upsert(spark, data_dir, "sensor_data", DEFAULT)


def upsert_annotations(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Flatten and upsert annotations, and return the resulting table."""
    return _upsert(spark, data_dir, "annotations", config)


def create_tables(
    spark: SparkSession, data_dir: str, in_place: bool = False
) -> DataFrame:
    """Create any missing store tables and return each table's row count.

    ``data_dir`` may contain no tables or not exist. Operates on a copy unless ``in_place`` is set.
    """
    store = Store(spark, data_dir)
    if not in_place:
        copy_path = new_output_path(spark, "store")
        store = (
            Store.copy_of(spark, data_dir, copy_path)
            if store.exists()
            else Store(spark, copy_path)
        )
    store.create()
    tables = store.read()
    return union_by_name(
        tables[name].agg(
            F.lit(name).alias("table_name"), F.count("token").alias("row_count")
        )
        for name in STORE_SCHEMAS
    )


def scan_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "samples",
    columns: Sequence[str] = ("token", "scene_token"),
) -> DataFrame:
    """Select columns from a stored table. Defaults to the sample-to-scene mapping."""
    return open_dataset(spark, data_dir)[table].select(*columns)


def load_all(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Load all four tables in a single batch and return their control totals."""
    store = Store.copy_of(spark, data_dir)
    load_export(store, read_parquet(spark, data_dir), config)
    return ingest.control_totals(store.read())


def load_store(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT,
    store_dir: str | None = None,
) -> DataFrame:
    """Load all four tables and reconcile their row counts against the raw feeds.

    If ``store_dir`` is given, the export is loaded into the store at that path.
    """
    store = Store(spark, store_dir) if store_dir else Store.copy_of(spark, data_dir)
    export = read_parquet(spark, data_dir)
    store.create()
    snapshot_before = store.read()
    with scratch_space(spark, PARQUET_CODEC) as scratch:
        feeds = stage_feeds(export, scratch, config)
        accepted_tokens = apply_feeds(store, feeds, scratch)
        return checkpoint(
            ingest.reconcile_load_counts(
                export, feeds, snapshot_before, store.read(), accepted_tokens
            )
        )


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Test recovery by interrupting a load during its last delivery and resuming it.

    Returns the control totals, which should match those of ``load_all``.
    """
    export = read_parquet(spark, data_dir)
    store_path = Store.copy_of(spark, data_dir).path
    stop_at = (
        history.get_distinct_deliveries(export).agg(F.max("delivery")).first()[0],
        "sensor_data",
    )
    try:
        load_deliveries(
            Store(spark, store_path),
            export,
            "drill",
            config,
            lambda *position: position == stop_at,
        )
    except LoadStopped as exc:
        log.info("%s; restarting from what is on storage", exc)
        load_deliveries(Store(spark, store_path), export, "drill", config)
    return ingest.control_totals(Store(spark, store_path).read())
