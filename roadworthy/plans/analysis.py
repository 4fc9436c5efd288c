"""Jobs that analyse readiness scores: contributing factors, trends and predictive value."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.models import anomalies, clusters, weights
from roadworthy.operators import insights
from roadworthy.operators.scoring import combine, measure_scenes, score_scenes
from roadworthy.plans.scores import readiness_score
from roadworthy.schemas import TRIAL_REPORT_SCHEMA
from roadworthy.sources.parquet import table_path
from roadworthy.sources.store import open_dataset


def reweighted_scores(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT,
    profiles: Mapping[str, tuple[float, ...]] = insights.WEIGHT_PROFILES,
) -> DataFrame:
    """Rescore all scenes under each weight profile to show the effect on ranks and bands."""
    dimensions_df = measure_scenes(open_dataset(spark, data_dir), config)
    return insights.reweighted_scores(dimensions_df, profiles, config)


def score_loss_attribution(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Return the dimension with the largest score loss per scene, and the band if it were fixed."""
    return insights.score_loss_attribution(
        readiness_score(spark, data_dir, config), config
    )


def dimension_influence(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Measure how much each dimension contributes to score variance across scenes."""
    return insights.dimension_influence(
        readiness_score(spark, data_dir, config), config
    )


def log_readiness(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Aggregate scores by drive log and identify each log's lowest-scoring scene."""
    dataset = open_dataset(spark, data_dir)
    return insights.log_readiness(score_scenes(dataset, config), dataset.scenes, config)


def daily_readiness_trend(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Aggregate scores by recording date, with a seven-day trailing mean to spot quality drops."""
    scores_df = combine(measure_scenes(open_dataset(spark, data_dir), config), config)
    return insights.daily_readiness_trend(scores_df, config)


def _load_scores_with_outcomes(
    spark: SparkSession, data_dir: str, config: ScoringConfig
) -> DataFrame:
    trial_reports_df = spark.read.schema(TRIAL_REPORT_SCHEMA).parquet(
        table_path(data_dir, "raw_scene")
    )
    return insights.with_outcome(
        readiness_score(spark, data_dir, config), trial_reports_df
    )


def score_outcome_validation(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Compare model-trial outcomes between scenes that score above 80 and the rest."""
    return insights.outcome_validation(
        _load_scores_with_outcomes(spark, data_dir, config)
    )


def fit_dimension_weights(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Fit dimension weights to model-trial outcomes and return them with the configured weights."""
    return weights.fit_dimension_weights(
        _load_scores_with_outcomes(spark, data_dir, config), config
    )


def scene_quality_clusters(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Cluster scenes by their dimension scores to identify failure modes."""
    return clusters.cluster_scenes(readiness_score(spark, data_dir, config), config)


def scene_anomalies(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Detect scenes whose combination of scores is an outlier for the dataset."""
    return anomalies.detect_scene_anomalies(readiness_score(spark, data_dir, config))
