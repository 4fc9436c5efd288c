"""End-to-end pipelines that load an export, score its scenes and track score changes."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from roadworthy.config import DEFAULT, SCORES, ScoringConfig
from roadworthy.dataset import Dataset
from roadworthy.operators import history, incremental, reports
from roadworthy.operators.ingest import validate_feed
from roadworthy.operators.scoring import score_scenes
from roadworthy.plans.loads import apply_feeds, load_export, stage_feeds
from roadworthy.plans.reporting import dashboard_report
from roadworthy.plans.validation import validate_store
from roadworthy.session import run_concurrently
from roadworthy.sources.json_export import export_as_json, read_export
from roadworthy.sources.parquet import read_parquet
from roadworthy.sources.published import get_published_paths
from roadworthy.sources.store import Store
from roadworthy.toolkit.files import PARQUET_CODEC
from roadworthy.toolkit.frames import union_by_name
from roadworthy.toolkit.scratch import new_output_path, scratch_space

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """Ranked scores for every scene in the store, with the scene count and mean DRS."""

    ranking: DataFrame
    scene_count: int
    mean_drs: float | None


def ingest(
    spark: SparkSession,
    export_root: str,
    version: str,
    store_dir: str,
    config: ScoringConfig = DEFAULT,
    strict: bool = False,
    layout: str | None = None,
) -> IngestResult:
    """Run the main pipeline: load a JSON export, then score and rank all scenes in the store.

    The store is created if it does not exist. Rejected rows are quarantined, except in
    ``strict`` mode, where they fail the run before anything is written.
    """
    store = Store(spark, store_dir)
    export = read_export(spark, export_root, version, layout, delivery=0)
    load_export(store, export, config, strict)
    ranking_df, _ = run_concurrently(
        spark,
        lambda: reports.rank_scenes(score_scenes(store.read(), config), *SCORES),
        lambda: store.keep_catalogues(export),
    )
    overview = reports.dataset_overview(ranking_df, config).first()
    log.info("scored %d scenes; mean DRS %s", overview.scene_count, overview.mean_drs)
    return IngestResult(ranking_df, overview.scene_count, overview.mean_drs)


def refresh(
    spark: SparkSession,
    export_root: str,
    version: str,
    store_dir: str,
    out_dir: str,
    config: ScoringConfig = DEFAULT,
    layout: str | None = None,
) -> dict[str, str]:
    """Run the recurring pipeline: load a JSON export, then publish check results and reports.

    The export is loaded even if its version was already loaded. Returns each table's output path.
    """
    store = Store(spark, store_dir)
    export = read_export(spark, export_root, version, layout, delivery=0)
    load_export(store, export, config)
    run_concurrently(
        spark,
        lambda: validate_store(spark, store_dir, config, out_dir),
        lambda: dashboard_report(spark, store_dir, config, out_dir),
        lambda: store.keep_catalogues(export),
    )
    return get_published_paths(spark, out_dir)


def load_and_rescore(
    store: Store, export: Dataset, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Load an export, rescore the affected scenes and return the score changes.

    Only changes are written. If the score table is missing or stale, it is rebuilt first.
    """
    store.create()
    snapshot_before = store.read()
    scores_table = store.scores()

    def rebuild_scores_if_stale() -> None:
        if scores_table.latest_label() != store.state_label(config):
            scores_table.replace(score_scenes(snapshot_before, config))

    with scratch_space(store.spark, PARQUET_CODEC) as scratch:
        _, feeds = run_concurrently(
            store.spark,
            rebuild_scores_if_stale,
            lambda: stage_feeds(export, scratch, config),
        )
        patch_label = f"rescore-{uuid4().hex}"
        apply_feeds(store, feeds, scratch, patch_label)
        changes = Dataset(
            lambda name: union_by_name(store.table(name).changes(patch_label))
        )
        affected_scenes_df = scratch.stage(
            incremental.find_affected_scenes(changes, snapshot_before.samples)
        )
        old_scores_df = scores_table.read()
        rescored_df = incremental.rescore(
            store.read(), affected_scenes_df, scratch, config
        )
        scores_table.patch(
            store.state_label(config), remove=affected_scenes_df, insert=rescored_df
        )
    return incremental.diff_scores(old_scores_df, scores_table.read(), config)


def ingest_and_score(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Convert the export in ``data_dir`` to JSON, ingest it and return the ranked scores."""
    store = Store.copy_of(spark, data_dir)
    with scratch_space(spark) as scratch:
        export_as_json(
            spark, data_dir, scratch.path, "current", layout="lines", gzip=True
        )
        return ingest(
            spark, scratch.path, "current", store.path, config, layout="lines"
        ).ranking


def first_load_and_score(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Create an empty store, load the export into it and score its scenes."""
    store = Store(spark, new_output_path(spark, "store"))
    load_export(store, read_parquet(spark, data_dir), config)
    return score_scenes(store.read(), config)


def incremental_rescore(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Load the export, rescore only the affected scenes and return those whose scores changed."""
    return load_and_rescore(
        Store.copy_of(spark, data_dir), read_parquet(spark, data_dir), config
    )


def _get_accepted_dataset(export: Dataset, config: ScoringConfig) -> Dataset:
    return Dataset(lambda table: validate_feed(table, export, config).accepted)


def delivery_change_log(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Count inserted, changed and unchanged rows per table and delivery."""
    dataset = read_parquet(spark, data_dir)
    return history.change_log(dataset, _get_accepted_dataset(dataset, config))


def score_history(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Summarise the store's readiness scores as of each delivery."""
    dataset = read_parquet(spark, data_dir)
    return history.score_history(
        dataset,
        _get_accepted_dataset(dataset, config),
        history.get_distinct_deliveries(dataset),
        config,
    )
