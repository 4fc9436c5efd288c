"""Score analytics: weight sensitivity, attribution, trends and validation against outcomes."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadworthy.config import (
    BANDS,
    DEFAULT,
    DIMENSIONS,
    SCORES,
    ScoringConfig,
    validate_weights,
)
from roadworthy.functions.numbers import (
    correlation,
    mean_score,
    round_score,
    to_tenths,
    has_variance,
)
from roadworthy.functions.scores import band_counts, readiness_band, weighted_sum
from roadworthy.functions.shapes import explode_records, alias_columns
from roadworthy.functions.timing import utc_date
from roadworthy.operators.merge import get_latest_records
from roadworthy.toolkit.ordering import count_before, with_running_aggregates

WEIGHT_PROFILES = {
    "default": DEFAULT.weights,
    "equal": (0.2, 0.2, 0.2, 0.2, 0.2),
    "timing": (0.2, 0.2, 0.4, 0.1, 0.1),
    "annotation": (0.15, 0.15, 0.1, 0.4, 0.2),
}


def reweighted_scores(
    dimensions: DataFrame,
    profiles: Mapping[str, tuple[float, ...]] = WEIGHT_PROFILES,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Score and rank every scene under each weight profile, using its unrounded dimensions.

    ``places_gained`` is relative to the ``default`` profile, falling back to the first profile.
    """
    for weights in profiles.values():
        validate_weights(weights, len(DIMENSIONS))
    baseline = "default" if "default" in profiles else next(iter(profiles))
    profile_scores = explode_records(
        {"profile": name, "drs_score": round_score(weighted_sum(DIMENSIONS, weights))}
        for name, weights in profiles.items()
    )
    ranked = with_running_aggregates(
        dimensions.select("scene_token", profile_scores),
        ["profile"],
        [-F.col("drs_score"), "scene_token"],
        ahead=count_before(F.lit(True)),
    )
    rank_index = F.col("ahead")
    baseline_rank_index = F.max(F.when(F.col("profile") == baseline, rank_index))
    return ranked.select(
        "profile",
        "scene_token",
        "drs_score",
        readiness_band(F.col("drs_score"), config.band_cutoffs).alias("readiness_band"),
        (rank_index + 1).alias("position"),
        (
            baseline_rank_index.over(Window.partitionBy("scene_token")) - rank_index
        ).alias("places_gained"),
    )


def score_loss_attribution(
    scores: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Return each scene's dimension with the largest weighted loss, and its band if that is fixed.

    Decimal arithmetic avoids floating-point error, so ties always go to the earlier dimension.
    """

    def to_decimal(score_col: str) -> Column:
        return F.col(score_col).cast("decimal(20, 1)")

    losses = {
        name: F.greatest(100 - to_decimal(name), F.lit(0)) * Decimal(str(weight))
        for name, weight in zip(DIMENSIONS, config.weights)
    }
    largest_loss = F.greatest(*DIMENSIONS)
    weakest_dimension = F.coalesce(
        *(F.when(F.col(name) == largest_loss, name) for name in DIMENSIONS)
    )
    repaired_score = to_decimal("drs_score") + largest_loss
    return scores.withColumns(losses).select(
        "scene_token",
        "drs_score",
        sum(map(F.col, DIMENSIONS)).cast("double").alias("total_loss"),
        largest_loss.cast("double").alias("largest_loss"),
        F.when(largest_loss > 0, weakest_dimension).alias("weakest_dimension"),
        repaired_score.cast("double").alias("repaired_drs"),
        readiness_band(repaired_score, config.band_cutoffs).alias("repaired_band"),
    )


def dimension_influence(
    scores: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Return each dimension's mean, standard deviation, DRS correlation and DRS variance share."""
    dimensions = explode_records(
        {"dimension": name, "weight": float(weight), "score": F.col(name)}
        for name, weight in zip(DIMENSIONS, config.weights)
    )
    score, drs = F.col("score"), F.col("drs_score")
    variance_share = F.try_divide(
        F.col("weight") * F.covar_pop(score, drs), F.var_pop(drs)
    )
    return (
        scores.select(drs, dimensions)
        .groupBy("dimension", "weight")
        .agg(
            mean_score(score).alias("mean_score"),
            F.stddev_pop(score).alias("stddev_score"),
            correlation(score, drs).alias("drs_correlation"),
            F.when(has_variance(drs), variance_share).alias("variance_share"),
        )
        .drop("weight")
    )


def log_readiness(
    scores: DataFrame, scenes: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Aggregate scene scores by driving log."""
    scene_logs = scenes.select(F.col("token").alias("scene_token"), "log_token")
    means = {f"mean_{name.split('_')[0]}": mean_score(F.col(name)) for name in SCORES}
    worst_scene = F.min(F.struct("drs_score", "scene_token"))
    return (
        scores.join(scene_logs, "scene_token", "left")
        .groupBy("log_token")
        .agg(
            F.count("*").alias("scene_count"),
            *alias_columns(means),
            worst_scene["drs_score"].alias("min_drs"),
            worst_scene["scene_token"].alias("worst_scene_token"),
            *band_counts(F.col("drs_score"), config.band_cutoffs),
        )
    )


def daily_readiness_trend(
    scores: DataFrame, config: ScoringConfig = DEFAULT, trailing_days: int = 7
) -> DataFrame:
    """Aggregate readiness by the UTC date on which each scene ``started``, with a trailing mean."""
    score, day = F.col("drs_score"), F.col("day")
    daily_totals = (
        scores.groupBy(utc_date(F.col("started")).alias("day"))
        .agg(
            F.count("*").alias("scenes"),
            F.sum(to_tenths(score)).alias("tenths"),
            F.count_if(score >= config.band_cutoffs[BANDS.index("Good")]).alias("good"),
        )
        .where(day.isNotNull())
    )

    def sum_current_day(name: str) -> Column:
        return F.sum(F.when(F.col("age") == 0, F.col(name)))

    # Explode each day into every date whose trailing window includes it.
    return (
        daily_totals.withColumn("age", F.explode(F.lit(list(range(trailing_days)))))
        .groupBy(F.date_add(day, F.col("age")).alias("recording_date"))
        .agg(
            sum_current_day("scenes").alias("scene_count"),
            (sum_current_day("tenths") / 10 / sum_current_day("scenes")).alias(
                "mean_drs"
            ),
            sum_current_day("good").alias("good_or_better"),
            F.sum("scenes").alias("trailing_scenes"),
            (F.sum("tenths") / 10 / F.sum("scenes")).alias("trailing_mean_drs"),
        )
        .where(F.col("scene_count") > 0)
    )


def with_outcome(scores: DataFrame, trial_reports: DataFrame) -> DataFrame:
    """Return the scored scenes whose latest header reports a finite model-trial ``outcome``."""
    # Spark orders NaN above infinity, so this single comparison filters out both.
    outcomes = get_latest_records(trial_reports).where(F.abs("outcome") < float("inf"))
    labels = outcomes.select(F.col("token").alias("scene_token"), "outcome")
    return scores.join(labels, "scene_token")


def outcome_validation(labelled_scores: DataFrame, cutoff: int = 80) -> DataFrame:
    """Compare the trial outcomes of scenes above a DRS cutoff with those of the rest."""
    is_above_cutoff = F.col("drs_score") > cutoff
    cohorts = {
        f"above_{cutoff}": is_above_cutoff,
        f"up_to_{cutoff}": ~is_above_cutoff,
        "all": F.lit(True),
    }

    def build_cohort_stats(cohort: str) -> dict:
        score, outcome = (
            F.when(cohorts[cohort], F.col(name)) for name in ("drs_score", "outcome")
        )
        return {
            "cohort": cohort,
            "scene_count": F.count(score),
            "mean_drs": mean_score(score),
            "mean_outcome": F.avg(outcome),
            "stddev_outcome": F.stddev_samp(outcome),
            "correlation": correlation(score, outcome),
        }

    return labelled_scores.agg(explode_records(map(build_cohort_stats, cohorts)))
