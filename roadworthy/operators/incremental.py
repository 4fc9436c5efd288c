"""Incremental scoring of scenes that were affected by a load or explicitly requested."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.config import DEFAULT, SCORES, ScoringConfig
from roadworthy.dataset import Dataset
from roadworthy.operators.reports import with_band
from roadworthy.operators.rollup import get_samples_with_scene
from roadworthy.operators.scoring import score_scenes
from roadworthy.toolkit.frames import union_by_name
from roadworthy.toolkit.joins import lookup_join, prefilter
from roadworthy.toolkit.scratch import ScratchDir, checkpoint

FACT_TABLES = ("sensor_data", "annotations")


def find_affected_scenes(changed: Dataset, samples: DataFrame) -> DataFrame:
    """Return the ``scene_token`` of every scene whose score may be affected by a store change.

    ``changed`` holds the added and removed rows of each table, so an update that moves a row
    affects both its old and its new scene. ``samples`` may be a snapshot from before or after
    the change.
    """
    sample_tokens = union_by_name(
        changed[table].select("sample_token") for table in FACT_TABLES
    ).distinct()
    scene_tokens = [
        changed.scenes.select(F.col("token").alias("scene_token")),
        changed.samples.select("scene_token"),
        get_samples_with_scene(samples)
        .join(sample_tokens, "sample_token", "left_semi")
        .select("scene_token"),
    ]
    return union_by_name(scene_tokens).dropna().distinct()


def rescore(
    tables: Dataset,
    scene_tokens: DataFrame,
    scratch: ScratchDir,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Compute the score table for only the given distinct ``scene_token`` values."""
    return score_scenes(
        _filter_to_scenes(tables, tables.scenes, scene_tokens, scratch.stage), config
    )


def filter_by_scene_names(tables: Dataset, names: Sequence[str]) -> Dataset:
    """Return the inputs needed to score only the scenes with these exact names."""
    headers = tables.scenes.where(F.col("name").isin(list(names)))
    scene_tokens = headers.select(F.col("token").alias("scene_token"))
    return _filter_to_scenes(tables, headers, scene_tokens, checkpoint)


def _filter_to_scenes(
    tables: Dataset,
    headers: DataFrame,
    scene_tokens: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
) -> Dataset:
    samples = tables.samples.select("token", "scene_token", "timestamp")
    samples = materialize(
        lookup_join(samples, scene_tokens, ["scene_token"], measure=True)
    )
    sample_tokens = samples.select(F.col("token").alias("sample_token"))
    facts = {name: prefilter(tables[name], sample_tokens) for name in FACT_TABLES}
    return Dataset.of(scenes=headers, samples=samples, **facts)


def diff_scores(
    old: DataFrame, new: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Return the scenes that were added, removed or changed between two score tables."""

    def nest_scores(scores: DataFrame, alias: str) -> DataFrame:
        score_struct = F.struct(*SCORES, "readiness_band").alias(alias)
        return with_band(scores, config).select("scene_token", score_struct)

    old_row, new_row = F.col("old"), F.col("new")
    change_kind = (
        F.when(old_row.isNull(), "added")
        .when(new_row.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        nest_scores(old, "old")
        .join(nest_scores(new, "new"), "scene_token", "full")
        .where(~old_row.eqNullSafe(new_row))
        .select(
            "scene_token",
            change_kind.alias("change_kind"),
            old_row["drs_score"].alias("old_drs"),
            new_row["drs_score"].alias("new_drs"),
            old_row["readiness_band"].alias("old_band"),
            new_row["readiness_band"].alias("new_band"),
        )
    )
