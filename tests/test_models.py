"""Tests that compare the models with naive reference implementations."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from roadworthy.config import DEFAULT
from roadworthy.models import anomalies, clusters, ghost_rate, weights
from roadworthy.plans import analysis, analysis_sql, audits, scores_sql
from roadworthy.schemas import DOUBLE, SCORE_TABLE_SCHEMA, build_schema
from roadworthy.toolkit.frames import create_small_dataframe
from tests.compare import assert_same_rows, sql_rows
from tests.fleets import make_rows


def create_score_table(spark, points):
    rows = [(f"s{n}", *map(float, p), float(np.mean(p))) for n, p in enumerate(points)]
    return create_small_dataframe(spark, rows, SCORE_TABLE_SCHEMA)


def load_scored_points(data_dir):
    rows = sorted(sql_rows(scores_sql.READINESS_SCORE, data_dir))
    return rows, np.array([row[1:6] for row in rows])


@pytest.fixture(params=["larger_fleet_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job",
    [
        analysis.fit_dimension_weights,
        analysis.scene_quality_clusters,
        analysis.scene_anomalies,
        audits.ghost_probability_model,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_fitted_weights_are_at_least_as_good_as_grid_search(spark, data_dir):
    train = np.array(
        [
            row[1:6] + row[7:]
            for row in sql_rows(analysis_sql.SCORES_WITH_OUTCOMES, data_dir)
        ]
    )

    def rmse(candidate):
        return np.sqrt(np.mean((train[:, :5] @ candidate - train[:, 5]) ** 2))

    rows = sorted(analysis.fit_dimension_weights(spark, data_dir).collect())
    fitted = np.array([row.fitted_weight for row in rows])
    assert fitted.min() >= 0 and fitted.sum() == pytest.approx(1)
    assert rows[0][3:] == pytest.approx(
        (len(train), rmse(DEFAULT.weights), rmse(fitted))
    )
    grid = [(*w, 20 - sum(w)) for w in product(range(21), repeat=4) if sum(w) <= 20]
    assert rmse(fitted) <= min(map(rmse, np.array(grid) / 20)) + 1e-9


def test_recovers_true_weights_despite_outlier_in_one_dimension(spark):
    true_weights = [0.6, 0.0, 0.1, 0.0, 0.3]
    points = np.random.default_rng(5).uniform(0, 100, (40, 5)).round(1)
    points[0, 1] = -5e7
    rows = [("s", *point, 0.0, point @ true_weights) for point in points]
    labelled_df = create_small_dataframe(
        spark, rows, build_schema(SCORE_TABLE_SCHEMA, outcome=DOUBLE)
    )
    fitted = sorted(weights.fit_dimension_weights(labelled_df).collect())
    assert [row.fitted_weight for row in fitted] == pytest.approx(
        true_weights, abs=1e-6
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    rows, points = load_scored_points(data_dir)
    precision = np.linalg.inv(np.cov(points.T, bias=True) + np.eye(5))
    distances = [
        float(deviation @ precision @ deviation)
        for deviation in points - points.mean(axis=0)
    ]
    assert_same_rows(
        analysis.scene_anomalies(spark, data_dir),
        [
            (row[0], row[6], distance, distance > 15.086)
            for row, distance in zip(rows, distances)
        ],
    )


def test_single_scene_is_not_flagged_as_anomaly(spark):
    single_scene_df = create_score_table(spark, [(10, 20, 30, 40, 50)])
    assert_same_rows(
        anomalies.detect_scene_anomalies(single_scene_df), [("s0", 30.0, 0.0, False)]
    )


def test_clusters_converge_with_inertia_no_higher_than_score_bands(spark, data_dir):
    _, points = load_scored_points(data_dir)
    rows = sorted(analysis.scene_quality_clusters(spark, data_dir).collect())
    drs, cluster, distance = np.array([row[1:] for row in rows]).T
    assert set(cluster) == {1, 2, 3, 4, 5}
    assert (np.diff([drs[cluster == n].mean() for n in range(1, 6)]) >= 0).all()

    centroids = np.array([points[cluster == n].mean(axis=0) for n in range(1, 6)])
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distance == pytest.approx(
        centroid_distances[range(len(rows)), cluster.astype(int) - 1], abs=1e-6
    )
    assert np.mean(distance <= centroid_distances.min(axis=1) + 1e-6) >= 0.98

    band = np.digitize(drs, sorted(DEFAULT.band_cutoffs))
    band_inertia = sum(
        points[band == n].var(axis=0).sum() * np.sum(band == n) for n in set(band)
    )
    assert np.sum(distance**2) <= band_inertia


@pytest.mark.parametrize("patterns", [1, 3, 6])
def test_single_band_yields_one_cluster_per_distinct_point_up_to_k(spark, patterns):
    points = [(0.1, 0.7, 33.3, n / 10, 8.7) for n in range(patterns)] * 3
    rows = clusters.cluster_scenes(create_score_table(spark, points)).collect()
    assert {row.cluster_id for row in rows} == set(range(1, min(patterns, 5) + 1))
    assert len({(row.drs_score, row.cluster_id) for row in rows}) == patterns


def test_expected_ghost_counts_match_gradient_descent(spark, messy_dir):
    # Once a session has used an Observation, a model referencing it cannot be serialized to executors.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    rows = sql_rows(
        """
        SELECT category_name, visibility_token, scene_token, num_lidar_pts = 0 AND num_radar_pts = 0
        FROM annotations LEFT JOIN samples ON samples.token = sample_token
        WHERE num_lidar_pts IS NOT NULL AND num_radar_pts IS NOT NULL
        """,
        messy_dir,
    )
    levels = list({(feature, row[feature]) for row in rows for feature in (0, 1)})
    features = np.array(
        [[row[index] == value for index, value in levels] for row in rows], float
    )
    scene_tokens = np.array([row[2] for row in rows])
    is_ghost = np.array([row[3] for row in rows])

    coefficients = np.zeros(len(levels))
    intercept = 0.0
    learning_rate = 2 / len(rows)
    for _ in range(20_000):
        predicted = 1 / (1 + np.exp(-features @ coefficients - intercept))
        coefficients -= learning_rate * (
            features.T @ (predicted - is_ghost) + coefficients
        )
        intercept -= learning_rate * np.sum(predicted - is_ghost)

    actual = {
        row[0]: row[1:]
        for row in audits.ghost_probability_model(spark, messy_dir).collect()
    }
    assert actual.keys() == set(scene_tokens) - {None}
    for token, counts in actual.items():
        mask = scene_tokens == token
        assert counts == pytest.approx(
            (mask.sum(), is_ghost[mask].sum(), predicted[mask].sum()), rel=1e-4
        )


@pytest.fixture
def many_cells(spark):
    """Return annotations skewed across 2,400 feature combinations; ghost rate depends on both features."""
    return spark.range(60_000, numPartitions=2).selectExpr(
        "string(if(id < 20000, id % 60, id % 3)) AS category_name",
        "string(id div 60 % 40) AS visibility_token",
        "pmod(xxhash64(id), 200) < int(category_name) + int(visibility_token) AS ghost",
    )


def test_high_cardinality_fit_matches_newtons_method(many_cells):
    group_counts = (
        many_cells.toPandas()
        .groupby(list(ghost_rate.FEATURES))
        .ghost.agg(["size", "sum"])
    )
    design = (
        pd.get_dummies(group_counts.index.to_frame())
        .assign(intercept=1)
        .to_numpy(float)
    )
    group_sizes, ghost_counts = group_counts.to_numpy().T
    penalty = np.diag([1.0] * 100 + [0.0])
    coefficients = np.zeros(101)
    for _ in range(15):
        predicted = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (group_sizes * predicted - ghost_counts) + penalty @ coefficients
        )
        hessian = (
            design.T * (group_sizes * predicted * (1 - predicted)) @ design + penalty
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    fitted = [
        row[2]
        for row in sorted(ghost_rate.predict_ghost_probabilities(many_cells).collect())
    ]
    assert len(fitted) == 2_400 and fitted == pytest.approx(predicted, rel=1e-3)


def test_fit_raises_when_not_converged(many_cells, monkeypatch):
    monkeypatch.setattr(ghost_rate, "MAX_ITERATIONS", 1)
    with pytest.raises(ghost_rate.NotConvergedError):
        ghost_rate.predict_ghost_probabilities(many_cells)


@pytest.mark.parametrize(("hits", "ghosts"), [(0, 2), (4, 0)])
def test_single_class_input_uses_label_as_probability(spark, folder_with, hits, ghosts):
    data_dir = folder_with(
        samples=make_rows("token scene_token", ("a1", "A")),
        annotations=make_rows(
            "sample_token num_lidar_pts num_radar_pts", *[("a1", hits, 0)] * 2
        ),
    )
    expected = [("A", 2, ghosts, float(ghosts))]
    assert_same_rows(audits.ghost_probability_model(spark, data_dir), expected)
