"""Jobs that derive a new store from a scored store without modifying the source."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.dataset import Dataset
from roadworthy.functions.scores import readiness_band
from roadworthy.operators import curation
from roadworthy.operators.scoring import score_scenes
from roadworthy.sources.published import publish
from roadworthy.sources.store import Store, open_dataset
from roadworthy.toolkit.scratch import checkpoint, scratch_space

log = logging.getLogger(__name__)

# Subdirectory of a derived store that holds its lineage tables.
RECORDS = "records"


def publish_ready_scenes(
    spark: SparkSession,
    store_dir: str,
    config: ScoringConfig = DEFAULT,
    target_dir: str | None = None,
    min_score: float | None = None,
) -> DataFrame:
    """Write scenes scoring at least ``min_score`` in full to a new store and return its manifest.

    ``min_score`` defaults to the lower bound of the Good band.
    """
    min_score = config.band_cutoffs[1] if min_score is None else min_score
    source = open_dataset(spark, store_dir)
    with scratch_space(spark) as scratch:
        scores_df = scratch.stage(score_scenes(source, config))
        ready_df = scores_df.where(F.col("drs_score") >= min_score).select(
            "scene_token"
        )
        target = _create_derived_store(
            curation.select_scenes(source, ready_df, scratch), target_dir
        )
        manifest_df = curation.build_manifest(
            source, scores_df, target.read(), min_score
        )
        return publish(spark, f"{target.path}/{RECORDS}", {"manifest": manifest_df})[
            "manifest"
        ]


def repair_and_rescore(
    spark: SparkSession,
    store_dir: str,
    config: ScoringConfig = DEFAULT,
    target_dir: str | None = None,
) -> DataFrame:
    """Write a repaired copy of a store and return each scene's repairs and old and new scores."""
    source = open_dataset(spark, store_dir)
    with scratch_space(spark) as scratch:
        repair_result = curation.repair_dataset(source, scratch)
        target = _create_derived_store(repair_result.tables, target_dir)
        publish(
            spark, f"{target.path}/{RECORDS}", {"removed_ghosts": repair_result.ghosts}
        )
        changes_df = checkpoint(repair_result.changes)

    old_df, new_df = (
        score_scenes(dataset, config).select(
            "scene_token", F.col("drs_score").alias(score_col)
        )
        for score_col, dataset in (("old_drs", source), ("new_drs", target.read()))
    )
    band_cols = {
        f"{prefix}_band": readiness_band(F.col(f"{prefix}_drs"), config.band_cutoffs)
        for prefix in ("old", "new")
    }
    return (
        changes_df.join(old_df, "scene_token")
        .join(new_df, "scene_token")
        .withColumns(band_cols)
    )


def _create_derived_store(dataset: Dataset, target_dir: str | None) -> Store:
    target = Store.holding(dataset, target_dir)
    log.log(
        logging.INFO if target_dir else logging.WARNING,
        "wrote a store to %s",
        target.path,
    )
    return target
