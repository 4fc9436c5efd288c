"""Object category statistics and rarity-weighted scene diversity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadworthy.functions.numbers import total
from roadworthy.operators.rollup import get_distinct_names, get_samples_with_scene
from roadworthy.toolkit.joins import lookup_join
from roadworthy.toolkit.scratch import checkpoint

# 2**14 registers give a HyperLogLog sketch a standard error below 1%.
SKETCH_BITS = 14


def rarity_weighted_diversity(
    samples: DataFrame, annotations: DataFrame, categories: DataFrame
) -> DataFrame:
    """Score the category diversity of each annotated scene, weighting rare categories higher.

    A category that makes up 1/k of all annotations has weight ln(1 + k). Names missing from
    ``categories`` are ignored, since a misspelling would otherwise be the rarest category.
    """
    pairs = get_distinct_names(
        annotations, "category_name", get_samples_with_scene(samples), "scene_token"
    )
    return score_by_rarity(pairs, annotations, categories)


def score_by_rarity(
    scene_categories: DataFrame, annotations: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute ``rarity_weighted_diversity`` from distinct (scene, category name) pairs."""
    frequencies = checkpoint(
        annotations.groupBy("category_name")
        .agg(F.count("*").alias("uses"))
        .join(
            categories.select(F.col("name").alias("category_name")),
            "category_name",
            "left_semi",
        )
    )
    (total_annotations,) = frequencies.agg(total("uses")).first()
    weight = F.ln(1 + F.lit(total_annotations) / F.col("uses"))
    (total_weight,) = frequencies.agg(total(weight)).first()

    # Cap at 100: the sums run in different orders, so a scene with every category could exceed it.
    score = F.least(
        F.zeroifnull(F.try_divide(100 * F.sum(weight), F.lit(total_weight))), F.lit(100)
    )
    rarest = F.min(F.when(F.col("uses").isNotNull(), F.struct("uses", "category_name")))
    return (
        lookup_join(
            scene_categories, frequencies, ["category_name"], "left", measure=True
        )
        .groupBy("scene_token")
        .agg(
            F.count("uses").alias("listed_categories"),
            score.alias("rarity_score"),
            rarest["category_name"].alias("rarest_category"),
        )
    )


def approx_distinct_objects(samples: DataFrame, annotations: DataFrame) -> DataFrame:
    """Estimate the number of distinct objects, samples and scenes per category.

    The row with a null category is the grand total, computed by merging the category sketches.
    """
    token_col_by_metric = {
        "approx_instances": "instance_token",
        "approx_samples": "sample_token",
        "approx_scenes": "scene_token",
    }
    labels = annotations.where(F.col("category_name").isNotNull()).select(
        "category_name", "instance_token", "sample_token"
    )

    def build_sketch(token_col: str) -> Column:
        # Tokens are hashed because the sketch would skip an empty string.
        return F.hll_sketch_agg(
            F.when(F.col(token_col).isNotNull(), F.xxhash64(token_col)), SKETCH_BITS
        )

    sketches = [
        build_sketch(token_col).alias(name)
        for name, token_col in token_col_by_metric.items()
    ]
    return (
        lookup_join(
            labels,
            get_samples_with_scene(samples).drop("sample_time"),
            ["sample_token"],
        )
        .groupBy("category_name")
        .agg(F.count("*").alias("annotations"), *sketches)
        .rollup("category_name")
        .agg(
            F.sum("annotations").alias("annotation_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in token_col_by_metric
            ),
        )
    )
