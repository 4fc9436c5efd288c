"""Analysis of ghost annotations: labels that neither lidar nor radar confirms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.functions.hits import (
    annotation_counts,
    ghost_ratio,
    is_confirmed,
    is_ghost,
)
from roadworthy.functions.shapes import alias_columns
from roadworthy.operators.rollup import get_timestamped_samples
from roadworthy.toolkit.joins import lookup_join, prefilter
from roadworthy.toolkit.ordering import count_before, with_running_aggregates

# Aggregation levels of the breakdown, indexed by grouping ID.
AGGREGATION_LEVELS = ("cell", "category", "visibility", "total")


def ghost_breakdown(annotations: DataFrame) -> DataFrame:
    """Count ghosts and flag conflicts by category and visibility, with subtotals and a total."""
    group_keys = ("category_name", "visibility_token")
    valid_flag = F.col("valid_flag")
    conflict_count = F.count_if(
        (valid_flag & is_ghost()) | (~valid_flag & is_confirmed())
    )
    counts = {**annotation_counts(), "flag_conflicts": conflict_count}
    level = F.lit(list(AGGREGATION_LEVELS))[F.grouping_id().cast("int")]
    # Pre-aggregate because a cube replicates its input once per grouping set.
    return (
        annotations.groupBy(*group_keys)
        .agg(*alias_columns(counts))
        .cube(*group_keys)
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in counts))
        .select("level", *group_keys, *counts, ghost_ratio().alias("ghost_ratio"))
    )


def ghost_tracks(samples: DataFrame, annotations: DataFrame) -> DataFrame:
    """Summarise each (scene, object) track that has a ghost annotation.

    Reports the longest run of consecutive ghosts and whether the object was ever confirmed.
    """
    track_keys = ["scene_token", "instance_token"]
    ghost_flag = F.col("ghost")
    labels = annotations.where(F.col("instance_token").isNotNull()).select(
        "token",
        "sample_token",
        "instance_token",
        is_ghost().alias("ghost"),
        is_confirmed().eqNullSafe(True).alias("confirmed"),
    )
    labels = prefilter(
        labels, labels.where(ghost_flag).select("instance_token").distinct()
    )
    timestamped = lookup_join(
        labels, get_timestamped_samples(samples), ["sample_token"]
    ).drop("sample_token")
    # Gaps and islands: ghosts in the same run have the same number of preceding non-ghost rows.
    runs = (
        with_running_aggregates(
            timestamped,
            track_keys,
            ["sample_time", "token"],
            run=count_before(~ghost_flag),
        )
        .groupBy(*track_keys, F.when(ghost_flag, F.col("run")))
        .agg(
            F.count("*").alias("annotations"),
            F.count_if(ghost_flag).alias("ghosts"),
            F.bool_or("confirmed").alias("confirmed"),
        )
    )
    return (
        runs.groupBy(*track_keys)
        .agg(
            F.sum("annotations").alias("total_annotations"),
            F.sum("ghosts").alias("ghost_annotations"),
            F.max("ghosts").alias("longest_ghost_run"),
            F.bool_or("confirmed").alias("ever_confirmed"),
        )
        .where(F.col("ghost_annotations") > 0)
    )
