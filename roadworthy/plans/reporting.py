"""Jobs that rescore the stored scenes and build reports from the scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.operators import reports
from roadworthy.operators.incremental import filter_by_scene_names
from roadworthy.operators.scoring import combine, measure_scenes, score_scenes
from roadworthy.plans.scores import readiness_score
from roadworthy.sources.published import publish
from roadworthy.sources.store import open_dataset

WATCHED_SCENES = ("test-track", "clip-0000006", "clip-0000041")


def _load_scorecards(
    spark: SparkSession, data_dir: str, config: ScoringConfig, name: str | None = None
) -> DataFrame:
    dataset = open_dataset(spark, data_dir)
    dataset = dataset if name is None else filter_by_scene_names(dataset, [name])
    return reports.build_scorecard(
        score_scenes(dataset, config), dataset.scenes, config
    )


def dashboard_report(
    spark: SparkSession,
    store_dir: str,
    config: ScoringConfig = DEFAULT,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the four dashboard tables and return the ranked scorecards.

    The store is scored and sorted once, so all five outputs are consistent.
    """
    scorecards_df = reports.build_ranked_scorecard(
        _load_scorecards(spark, store_dir, config)
    )
    tables = {
        "leaderboard": reports.build_leaderboard(scorecards_df),
        "subscore_breakdown": reports.subscore_breakdown(scorecards_df),
        "dataset_overview": reports.dataset_overview(scorecards_df, config),
        "annotation_quality": reports.annotation_quality(scorecards_df),
    }
    publish(spark, out_dir, tables)
    return scorecards_df


def ranked_scores(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Rank all scenes by descending readiness, with their six scores."""
    return reports.build_ranked_scores(readiness_score(spark, data_dir, config))


def leaderboard(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Rank all scenes by descending readiness, with name, description and band."""
    return reports.build_leaderboard(_load_scorecards(spark, data_dir, config))


def scene_detail(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT,
    name: str | None = None,
) -> DataFrame:
    """Return scores per scene name. If ``name`` is given, only matching scenes are scored."""
    return reports.build_scene_detail(
        _load_scorecards(spark, data_dir, config, name), name
    )


def subscore_breakdown(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT,
    name: str | None = None,
) -> DataFrame:
    """Return five labelled subscore rows per scene, optionally filtered by scene ``name``."""
    return reports.subscore_breakdown(_load_scorecards(spark, data_dir, config, name))


def scene_drilldown(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT,
    names: Sequence[str] = WATCHED_SCENES,
) -> DataFrame:
    """Score only the scenes in ``names`` and return each score with its underlying metrics."""
    dataset = filter_by_scene_names(open_dataset(spark, data_dir), names)
    scorecards_df = reports.build_scorecard(
        combine(measure_scenes(dataset, config), config), dataset.scenes, config
    )
    return reports.build_scene_drilldown(scorecards_df, config)


def annotation_quality(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Return each scene's annotation validity and diversity scores, ranked by readiness."""
    return reports.annotation_quality(_load_scorecards(spark, data_dir, config))


def dataset_overview(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Summarise readiness across the store and flag whether the scores cluster tightly."""
    return reports.dataset_overview(readiness_score(spark, data_dir, config), config)


def dimension_ranges(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Compute each dimension's range across scenes and check that it is within 0 to 100."""
    return reports.compute_dimension_ranges(readiness_score(spark, data_dir, config))


def label_scenes(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Return the score table with each scene's name and description."""
    dataset = open_dataset(spark, data_dir)
    return reports.with_labels(score_scenes(dataset, config), dataset.scenes)


def readiness_band(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Return the score table with each scene's readiness band."""
    return reports.with_band(readiness_score(spark, data_dir, config), config)
