"""Reports built from the score table: rankings, breakdowns and summaries."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadworthy.config import (
    DEFAULT,
    DIMENSIONS,
    DIMENSION_LABELS,
    SCORES,
    ScoringConfig,
)
from roadworthy.functions.hits import ANNOTATION_COUNTS
from roadworthy.functions.numbers import mean_score, round_score
from roadworthy.functions.scores import readiness_band
from roadworthy.functions.shapes import explode_records
from roadworthy.toolkit.ordering import with_position

SHORT_TOKEN_LENGTH = 8


def with_labels(scores: DataFrame, scenes: DataFrame) -> DataFrame:
    """Add ``scene_name`` and ``description``, which are null for a scene without a header."""
    labels = scenes.select(
        F.col("token").alias("scene_token"),
        F.col("name").alias("scene_name"),
        "description",
    )
    return scores.join(labels, "scene_token", "left")


def with_band(scores: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Add ``readiness_band``. Cutoffs are absolute, so bands are comparable across datasets."""
    band = readiness_band(F.col("drs_score"), config.band_cutoffs)
    return scores.withColumn("readiness_band", band)


def rank_scenes(scores: DataFrame, *columns: str) -> DataFrame:
    """Rank scenes by descending score, breaking ties by token.

    Returns ``position``, ``scene_token`` and the given columns. An existing ``position`` column
    is reused, so several reports can share one sort.
    """
    if "position" not in scores.columns:
        required_columns = dict.fromkeys(["scene_token", "drs_score", *columns])
        scores = with_position(
            scores.select(*required_columns), [F.desc("drs_score"), "scene_token"]
        )
    return scores.select("position", "scene_token", *columns)


def build_ranked_scores(scores: DataFrame) -> DataFrame:
    """Return all six scores per scene in rank order, with a short token for terminal output."""
    short_token = F.substring("scene_token", 1, SHORT_TOKEN_LENGTH)
    return rank_scenes(
        scores.withColumn("short_token", short_token), "short_token", *SCORES
    )


def build_scorecard(
    scores: DataFrame, scenes: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Add labels and readiness bands to the score table, as input to the reports below."""
    return with_band(with_labels(scores, scenes), config)


def build_ranked_scorecard(scorecards: DataFrame) -> DataFrame:
    """Return each scene's full scorecard in rank order."""
    return rank_scenes(
        scorecards, "scene_name", "description", *SCORES, "readiness_band"
    )


def build_leaderboard(scorecards: DataFrame) -> DataFrame:
    """Return each scene's name, description, score and band in rank order."""
    return rank_scenes(
        scorecards, "scene_name", "description", "drs_score", "readiness_band"
    )


def annotation_quality(scorecards: DataFrame) -> DataFrame:
    """Return the two annotation-based dimensions in leaderboard order."""
    return rank_scenes(
        scorecards, "scene_name", "d4_annotation_validity", "d5_scene_diversity"
    )


def subscore_breakdown(scorecards: DataFrame) -> DataFrame:
    """Unpivot the dimension scores into five labelled rows per scene, for a bar chart."""
    dimension_rows = explode_records(
        {"ordinal": ordinal, "dimension": label, "score": F.col(name)}
        for ordinal, (name, label) in enumerate(DIMENSION_LABELS.items(), start=1)
    )
    return scorecards.select("scene_token", "scene_name", dimension_rows)


def build_scene_detail(scorecards: DataFrame, name: str | None = None) -> DataFrame:
    """Return the scorecard of the highest-scoring scene for the given name, or for every name."""
    name_filter = (
        F.col("scene_name").isNotNull() if name is None else F.col("scene_name") == name
    )
    scorecard = F.struct("scene_token", "description", *SCORES, "readiness_band")
    return (
        scorecards.where(name_filter)
        .groupBy("scene_name")
        .agg(_best_scorecard(scorecard), F.count("*").alias("scenes_with_name"))
        .select("scene_name", "best.*", "scenes_with_name")
    )


def build_scene_drilldown(
    scorecards: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Return observed and reference values per dimension for the best scene of each name.

    ``scorecards`` must still include the metrics from ``measure_scenes``.
    """
    total_annotations, valid_annotations, ghost_annotations = map(
        F.zeroifnull, ANNOTATION_COUNTS
    )
    metrics = [
        (F.col("channels_present"), config.expected_channels, None),
        (F.col("nbr_samples"), F.col("expected_samples"), None),
        (F.col("mean_sync_delta_ms"), config.sync_threshold_ms, None),
        (valid_annotations, total_annotations, ghost_annotations),
        (F.col("distinct_categories"), config.total_categories, None),
    ]
    dimension_rows = explode_records(
        {
            "ordinal": ordinal,
            "dimension": DIMENSION_LABELS[name],
            "score": F.col(name),
            "observed": observed.cast("double"),
            "compared_with": F.lit(reference).cast("double"),
            "ghost_annotations": F.lit(ghost_count).cast("long"),
        }
        for ordinal, name, (observed, reference, ghost_count) in zip(
            count(1), DIMENSIONS, metrics
        )
    )
    best_scenes = (
        scorecards.groupBy("scene_name")
        .agg(_best_scorecard(F.struct(*scorecards.columns)))
        .select("best.*")
    )
    return best_scenes.select(
        "scene_token", "scene_name", dimension_rows, "drs_score", "readiness_band"
    )


def _best_scorecard(scorecard: Column) -> Column:
    """Aggregate to the scorecard with the highest score, breaking ties by lowest token."""
    return F.min_by(scorecard, F.struct(-F.col("drs_score"), "scene_token")).alias(
        "best"
    )


def dataset_overview(scores: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Return one row with the scene count, score statistics and whether scores cluster tightly."""
    score = F.col("drs_score")
    spread = F.max(score) - F.min(score)
    return scores.agg(
        F.count("*").alias("scene_count"),
        round_score(mean_score(score)).alias("mean_drs"),
        F.min(score).alias("min_drs"),
        F.max(score).alias("max_drs"),
        round_score(spread).alias("score_spread"),
        (spread < config.tight_spread).alias("clusters_tightly"),
    )


def compute_dimension_ranges(scores: DataFrame) -> DataFrame:
    """Compute each dimension's score range and the number of scenes outside 0 to 100."""
    score = F.col("score")
    return (
        scores.unpivot([], list(DIMENSIONS), "dimension", "score")
        .groupBy("dimension")
        .agg(
            F.min(score).alias("min_score"),
            F.max(score).alias("max_score"),
            round_score(F.max(score) - F.min(score)).alias("score_spread"),
            F.count_if(~score.between(0, 100)).alias("scenes_out_of_bounds"),
        )
        .withColumn("within_bounds", F.col("scenes_out_of_bounds") == 0)
    )
