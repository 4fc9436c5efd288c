"""An extended readiness score that addresses three known weaknesses of the default score.

Timing is scored after removing each camera's systematic offset, diversity is weighted by
category rarity, and radar is a separate dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.config import DEFAULT, DIMENSIONS, ScoringConfig, validate_weights
from roadworthy.dataset import Dataset
from roadworthy.functions.numbers import round_score
from roadworthy.functions.scores import readiness_band, timing_score, weighted_sum
from roadworthy.functions.shapes import alias_columns
from roadworthy.operators.clocks import median_offset_sync
from roadworthy.operators.diversity import score_by_rarity
from roadworthy.operators.radar import build_radar_facts, with_radar_confirmation
from roadworthy.operators.rollup import (
    get_out_of_vocabulary_names,
    get_samples_with_scene,
)
from roadworthy.operators.scoring import measure_scenes, build_scoring_facts
from roadworthy.session import run_concurrently
from roadworthy.toolkit.scratch import checkpoint

EXTENDED_DIMENSIONS = (
    "d1_sensor_coverage",
    "d2_frame_completeness",
    "d3_corrected",
    "d4_annotation_validity",
    "d5_rarity",
    "d6_radar",
)
# Radar's 0.1 weight is taken from coverage and completeness, which rarely differ between scenes.
EXTENDED_WEIGHTS = (0.2, 0.2, 0.2, 0.2, 0.1, 0.1)

# Weights of the radar components: coverage, punctuality and confirmation. Confirmation has the
# lowest weight because even a working radar misses many small or stationary objects.
RADAR_WEIGHTS = (0.5, 0.3, 0.2)


def _with_radar_dimension(metrics: DataFrame, config: ScoringConfig) -> DataFrame:
    components = {
        "coverage": F.col("radar_coverage"),
        "punctuality": timing_score(
            F.col("mean_abs_offset_ms"), config.sync_threshold_ms
        ),
        "confirmation": F.coalesce(F.col("radar_confirmed_ratio") * 100, F.lit(0.0)),
    }
    return metrics.withColumns(components).withColumn(
        "d6_radar", weighted_sum([*components], RADAR_WEIGHTS)
    )


def _compute_dimensions(
    tables: Dataset, categories: DataFrame, config: ScoringConfig
) -> DataFrame:
    """Compute the default, radar and rarity dimensions from a shared pass over the facts."""
    captures, labels = build_scoring_facts(tables, config)
    channels = captures.distinct["channels_present"]
    category_vocab = labels.distinct["distinct_categories"]
    category_set = F.struct(*alias_columns(category_vocab.merged()))
    facts = [
        captures,
        with_radar_confirmation(labels).also(per_scene={"name_set": category_set}),
        build_radar_facts(tables.samples, tables.sensor_data, channels),
    ]
    metrics = checkpoint(
        _with_radar_dimension(measure_scenes(tables, config, facts), config)
    )

    pairs = metrics.select("scene_token", "name_set.*")
    pairs = pairs.select(
        "scene_token", F.explode(category_vocab.members()).alias(category_vocab.column)
    )
    if not category_vocab.complete:
        samples = get_samples_with_scene(tables.samples)
        pairs = pairs.union(
            get_out_of_vocabulary_names(
                labels.rows, category_vocab, samples, "scene_token"
            )
        )
    rarity = score_by_rarity(pairs, tables.annotations, categories)
    rarity = rarity.withColumnRenamed("rarity_score", "d5_rarity")
    return metrics.join(rarity, "scene_token", "left")


def extended_scores(
    tables: Dataset,
    categories: DataFrame,
    config: ScoringConfig = DEFAULT,
    weights: tuple[float, ...] = EXTENDED_WEIGHTS,
) -> DataFrame:
    """Return the six dimensions, their weighted sum and the default DRS for each scored scene.

    As in the default score, missing measurements score 0 and rounding is applied last.
    """
    validate_weights(weights, len(EXTENDED_DIMENSIONS))
    metrics, timing = run_concurrently(
        tables.samples.sparkSession,
        lambda: _compute_dimensions(tables, categories, config),
        lambda: median_offset_sync(tables.samples, tables.sensor_data, config),
    )
    dimensions = metrics.join(timing, "scene_token", "left").fillna(
        0.0, EXTENDED_DIMENSIONS
    )
    extended_score = F.col("extended_score")
    return dimensions.select(
        "scene_token",
        *(round_score(F.col(name)).alias(name) for name in EXTENDED_DIMENSIONS),
        round_score(weighted_sum(EXTENDED_DIMENSIONS, weights)).alias("extended_score"),
        round_score(weighted_sum(DIMENSIONS, config.weights)).alias("drs_score"),
    ).withColumns(
        {
            "score_change": round_score(extended_score - F.col("drs_score")),
            "readiness_band": readiness_band(extended_score, config.band_cutoffs),
        }
    )
