"""Detect scenes with an unusual combination of dimension scores, even if the total is typical."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.config import DIMENSIONS
from roadworthy.functions.numbers import mean_score
from roadworthy.functions.scores import weighted_sum
from roadworthy.toolkit.scratch import checkpoint

# The 99th percentile of the chi-squared distribution with five degrees of freedom.
ANOMALY_CUTOFF = 15.086


def detect_scene_anomalies(
    scores: DataFrame, cutoff: float = ANOMALY_CUTOFF
) -> DataFrame:
    """Score scenes by squared Mahalanobis distance from the mean and flag those above ``cutoff``.

    Adding 1 to each variance keeps the covariance matrix invertible when a dimension is constant.
    """
    scores = checkpoint(scores)
    pairs = combinations_with_replacement(DIMENSIONS, 2)
    means, covariances = scores.agg(
        F.array(*(F.zeroifnull(mean_score(F.col(name))) for name in DIMENSIONS)),
        F.array(*(F.zeroifnull(F.covar_pop(*pair)) for pair in pairs)),
    ).first()

    covariance = np.eye(len(DIMENSIONS))
    covariance[np.triu_indices_from(covariance)] += covariances
    # Whitening decorrelates the scores, so Mahalanobis distance reduces to Euclidean distance.
    whitening = np.linalg.inv(np.linalg.cholesky(covariance.T))
    distance = sum(weighted_sum(DIMENSIONS, axis) ** 2 for axis in whitening.tolist())
    return (
        scores.withColumns(
            {name: F.col(name) - mean for name, mean in zip(DIMENSIONS, means)}
        )
        .select("scene_token", "drs_score", distance.alias("anomaly_score"))
        .withColumn("is_anomaly", F.col("anomaly_score") > cutoff)
    )
