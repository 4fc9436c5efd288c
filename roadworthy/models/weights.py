"""Fit the dimension weights to model-trial outcomes."""

from __future__ import annotations

import math
from itertools import combinations, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.config import DEFAULT, DIMENSIONS, ScoringConfig
from roadworthy.schemas import BIGINT, DOUBLE, STRING, build_schema
from roadworthy.toolkit.frames import create_small_dataframe

FITTED_WEIGHTS_SCHEMA = build_schema(
    dimension=STRING,
    default_weight=DOUBLE,
    fitted_weight=DOUBLE,
    labelled_scenes=BIGINT,
    default_rmse=DOUBLE,
    fitted_rmse=DOUBLE,
)


def fit_dimension_weights(
    labelled: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Fit weights to ``outcome`` by least squares, constrained to be non-negative and sum to 1.

    Because the weights sum to 1, the prediction error is the weighted sum of the per-dimension
    errors. The fit therefore only needs the second-moment matrix of those errors.
    """
    errors = [F.col(name) - F.col("outcome") for name in DIMENSIONS]
    mean_products = F.array(
        *(F.avg(left * right) for left, right in product(errors, repeat=2))
    )
    num_scenes, flat_moments = labelled.agg(F.count("*"), mean_products).first()
    rows = []
    if num_scenes:
        moments = np.reshape(flat_moments, (len(DIMENSIONS), -1))
        default = np.array(config.weights, dtype=float)
        fitted = _minimise_on_simplex(moments)
        rmse = [
            math.sqrt(max(weights @ moments @ weights, 0))
            for weights in (default, fitted)
        ]
        rows = [(*row, num_scenes, *rmse) for row in zip(DIMENSIONS, default, fitted)]
    return create_small_dataframe(labelled.sparkSession, rows, FITTED_WEIGHTS_SCHEMA)


def _minimise_on_simplex(moments: np.ndarray) -> np.ndarray:
    """Minimise ``w @ moments @ w`` exactly by enumerating every subset of non-zero weights."""
    num_dims = len(moments)
    candidates = list(np.eye(num_dims))
    for support_size in range(2, num_dims + 1):
        for support in map(list, combinations(range(num_dims), support_size)):
            # Scale to a unit diagonal so large errors in one dimension cannot destabilise the solve.
            scale = 1 / np.sqrt(np.maximum(moments[support, support], 1))
            block = moments[np.ix_(support, support)] * np.outer(scale, scale)
            kkt_matrix = np.block([[block, scale[:, None]], [scale, 0]])
            solution = np.linalg.lstsq(
                kkt_matrix, np.eye(support_size + 1)[-1], rcond=None
            )[0]
            weights = np.zeros(num_dims)
            weights[support] = np.maximum(solution[:-1] * scale, 0)
            if weights.sum() > 0:
                candidates.append(weights / weights.sum())
    return min(candidates, key=lambda weights: weights @ moments @ weights)
