"""Estimate the number of ghost annotations per scene from object category and visibility.

A logistic regression predicts "ghost" from the one-hot encoded category and visibility level. It
minimises the summed log loss plus an L2 penalty of half the squared coefficients; the intercept is
not regularised. Annotations are grouped into one cell per combination of feature values, and the
cell counts are sufficient statistics for the fit.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.functions.hits import is_ghost
from roadworthy.functions.numbers import total
from roadworthy.functions.shapes import explode_records
from roadworthy.operators.rollup import roll_up, build_additive_facts
from roadworthy.schemas import DOUBLE, STRING, build_schema
from roadworthy.toolkit.frames import create_small_dataframe
from roadworthy.toolkit.joins import lookup_join
from roadworthy.toolkit.scratch import checkpoint, scratch_space

FEATURES = ("category_name", "visibility_token")

MAX_ITERATIONS = 1_000
# Maximum relative deviation from the optimum in the predicted ghost count of any feature value.
TOLERANCE = 1e-3


class NotConvergedError(RuntimeError):
    """Raised when the optimiser fails to converge."""


def expected_ghosts(samples: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return the observed and expected ghost counts for each scene.

    Annotations missing either hit count are excluded. Those without a scene are still used for
    training.
    """
    labelled = annotations.dropna(subset=["num_lidar_pts", "num_radar_pts"]).select(
        "sample_token", *FEATURES, is_ghost().alias("ghost")
    )
    # Null is a valid feature value, so use a struct join key to make the join null-safe.
    join_key = F.struct(*FEATURES).alias("cell")
    predictions = lookup_join(
        labelled.select("sample_token", "ghost", join_key),
        predict_ghost_probabilities(labelled).select(join_key, "probability"),
        ["cell"],
    )
    counts = {
        "total_annotations": F.count("*"),
        "ghost_annotations": F.count_if("ghost"),
        "expected_ghosts": F.sum("probability"),
    }
    return roll_up(samples, build_additive_facts(predictions, counts)).where(
        F.col("total_annotations") > 0
    )


def predict_ghost_probabilities(labelled: DataFrame) -> DataFrame:
    """Fit the model on the features and ``ghost`` label, and return each cell's ghost probability.

    Raises ``NotConvergedError`` if the fit does not converge.
    """
    counts = F.count("*").alias("annotations"), F.count_if("ghost").alias("ghosts")
    with scratch_space(labelled.sparkSession) as scratch:
        return checkpoint(_fit(scratch.stage(labelled.groupBy(*FEATURES).agg(*counts))))


def _fit(cells: DataFrame) -> DataFrame:
    """Fit the model with Spark ML, representing each cell as one weighted row per label."""
    size = F.col("annotations")
    ghosts = F.col("ghosts")
    total_annotations, total_ghosts = cells.agg(total(size), total(ghosts)).first()
    if total_ghosts in (0, total_annotations):
        return cells.select(*FEATURES, (ghosts / size).alias("probability"))

    levels = (F.to_json(F.create_map(F.lit(name), name)) for name in FEATURES)
    cells = cells.withColumn("levels", F.array(*levels))
    vectorizer = CountVectorizer(
        inputCol="levels", outputCol="features", vocabSize=2**31 - 1
    )
    vectorizer = vectorizer.fit(cells)
    cells = vectorizer.transform(cells)
    outcomes = explode_records(
        [{"label": 1.0, "weight": ghosts}, {"label": 0.0, "weight": size - ghosts}]
    )
    # Spark ML averages the loss, so the penalty is divided by the number of annotations too.
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / total_annotations,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-12,
    )
    model = regression.fit(
        cells.select("features", outcomes).where(F.col("weight") > 0)
    )
    coefficients = model.coefficients.toArray()
    cells = _with_probability(
        cells, zip(vectorizer.vocabulary, coefficients), model.intercept
    )
    _check_convergence(cells, coefficients)
    return cells.select(*FEATURES, "probability")


def _with_probability(
    cells: DataFrame, coefficients: Iterable[tuple], intercept: float
) -> DataFrame:
    """Add a ``probability`` column computed from the coefficients and intercept.

    Spark ML's built-in prediction fails in a session that uses observations.
    """
    schema = build_schema(level=STRING, coefficient=DOUBLE)
    coefficients_df = create_small_dataframe(cells.sparkSession, coefficients, schema)
    cells = cells.withColumn("odds", F.lit(intercept))
    for index in range(len(FEATURES)):
        cells = lookup_join(
            cells.withColumn("level", F.col("levels")[index]),
            coefficients_df,
            ["level"],
        )
        cells = cells.withColumn("odds", F.col("odds") + F.col("coefficient")).drop(
            "coefficient"
        )
    return cells.withColumn("probability", 1 / (1 + F.exp(-F.col("odds"))))


def _check_convergence(cells: DataFrame, coefficients: np.ndarray) -> None:
    """Raise ``NotConvergedError`` if the fit is not within ``TOLERANCE`` of the optimum.

    At the optimum, observed minus predicted ghosts equals the coefficient for each feature value.
    """
    weights = F.col("annotations") * F.col("probability"), F.col("ghosts").cast(
        "double"
    )
    sums = cells.agg(
        *(Summarizer.sum(F.col("features"), weight) for weight in weights)
    ).first()
    predicted, observed = (vector.toArray() for vector in sums)
    max_error = np.max(np.abs(predicted + coefficients - observed) / (predicted + 1))
    if max_error > TOLERANCE:
        raise NotConvergedError(
            f"the ghost model is {max_error:.2%} away from its optimum"
        )
