"""K-means clustering of scenes by their dimension scores.

Clusters are initialised from the readiness bands, and no iteration increases the within-cluster
sum of squares. The fit therefore needs no random seed and is never worse than grouping by band.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from roadworthy.config import BANDS, DEFAULT, DIMENSIONS, ScoringConfig
from roadworthy.functions.numbers import mean_score, to_tenths
from roadworthy.functions.scores import readiness_band
from roadworthy.functions.shapes import array_literal
from roadworthy.toolkit.scratch import checkpoint

Point = list[float]

NUM_CLUSTERS = len(BANDS)
# Stop iterating once at most this fraction of scenes would be reassigned.
CONVERGENCE_THRESHOLD = 0.005


def cluster_scenes(scores: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Return each scene's ``cluster_id`` and its distance to the cluster mean.

    Cluster IDs start at 1, in ascending order of mean DRS. There are as many clusters as bands,
    or one per distinct score vector if there are fewer.
    """
    scores = checkpoint(scores)
    centroids = _init_centroids(scores, config)
    clusters = _assign_clusters(scores, centroids, centroids)
    while True:
        centroids = [centroids[cluster.centre] for cluster in clusters]
        means = [cluster.mean for cluster in clusters]
        seeds = (
            _find_farthest_point(scores, means) if len(clusters) < NUM_CLUSTERS else []
        )
        next_clusters = _assign_clusters(scores, means + seeds, centroids)
        num_moved, num_scenes = (
            sum(row[name] for row in next_clusters) for name in ("moved", "scenes")
        )
        if not seeds and num_moved <= CONVERGENCE_THRESHOLD * num_scenes:
            break
        centroids, clusters = means + seeds, next_clusters

    by_readiness = sorted(clusters, key=lambda cluster: cluster.mean_drs)
    cluster_ids = array_literal(
        [by_readiness.index(cluster) + 1 for cluster in clusters], "int"
    )
    nearest_index = _nearest_centroid_index("to_centres")
    return _with_distances(scores, to_centres=centroids, to_means=means).select(
        "scene_token",
        "drs_score",
        cluster_ids[nearest_index].alias("cluster_id"),
        F.sqrt(F.col("to_means")[nearest_index]).alias("distance"),
    )


def _init_centroids(scores: DataFrame, config: ScoringConfig) -> list[Point]:
    """Initialise centroids by running k-means on a coarse grid, to reduce the number of full scans.

    Ten buckets per dimension give at most 100,000 cells per band, regardless of the scene count.
    """
    band = readiness_band(F.col("drs_score"), config.band_cutoffs).alias("band")
    buckets = [F.width_bucket(name, F.lit(10), F.lit(90), 8) for name in DIMENSIONS]
    cells = sorted(
        scores.groupBy(band, *buckets).agg(_mean_point(), F.count("*")).collect()
    )
    if not cells:
        return []
    points = np.array([cell.mean for cell in cells])
    weights = np.array([cell[-1] for cell in cells])
    labels, inertia = np.array([cell.band for cell in cells]), np.inf
    while True:
        masks = (labels == label for label in np.unique(labels))
        centroids = np.array(
            [np.average(points[mask], 0, weights[mask]) for mask in masks]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        if weights @ distances.min(axis=1) >= inertia:
            return centroids.tolist()
        labels, inertia = distances.argmin(axis=1), weights @ distances.min(axis=1)


def _assign_clusters(
    scores: DataFrame, centroids: list[Point], prev_centroids: list[Point]
) -> list[Row]:
    """Assign scenes to their nearest centroid and return statistics for each non-empty cluster.

    ``moved`` counts the scenes that had a different assignment under ``prev_centroids``.
    """
    clusters = (
        _with_distances(scores, now=centroids, earlier=prev_centroids)
        .groupBy(_nearest_centroid_index("now").alias("centre"))
        .agg(
            F.count("*").alias("scenes"),
            F.count_if(
                _nearest_centroid_index("now") != _nearest_centroid_index("earlier")
            ).alias("moved"),
            _mean_point(),
            mean_score(F.col("drs_score")).alias("mean_drs"),
        )
    )
    return sorted(clusters.collect())


def _find_farthest_point(scores: DataFrame, centroids: list[Point]) -> list[Point]:
    """Find the point farthest from its nearest centroid, to seed a new cluster.

    Returns an empty list if every point coincides with a centroid.
    """
    min_dist = F.array_min("gaps")
    candidate = F.struct(min_dist, F.array(*DIMENSIONS).alias("point"))
    (farthest,) = (
        _with_distances(scores, gaps=centroids)
        .where(min_dist > 0)
        .agg(F.max(candidate))
        .first()
    )
    return [farthest.point] if farthest else []


def _mean_point() -> Column:
    # Average integer tenths so that the mean of identical points has no floating-point error.
    return F.array(*(F.avg(to_tenths(F.col(name))) / 10 for name in DIMENSIONS)).alias(
        "mean"
    )


def _with_distances(scores: DataFrame, **centroids_by_column: list[Point]) -> DataFrame:
    """Add an array column of squared distances for each list of centroids.

    Centroids are passed as a column instead of inlined as literals, so Spark compiles the
    expression once and reuses it across iterations.
    """

    def squared_distance_sql(index: int) -> str:
        diffs = (
            f"({name} - get(_centres, {index})[{i}])"
            for i, name in enumerate(DIMENSIONS)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances = F.array(
        *(F.expr(squared_distance_sql(index)) for index in range(NUM_CLUSTERS))
    )
    for name, centroids in centroids_by_column.items():
        centroids_col = F.explode(array_literal([centroids], "array<array<double>>"))
        scores = scores.withColumn("_centres", centroids_col).withColumn(
            name, distances
        )
    return scores.drop("_centres")


def _nearest_centroid_index(distances_col: str) -> Column:
    return (F.array_position(distances_col, F.array_min(distances_col)) - 1).cast("int")
