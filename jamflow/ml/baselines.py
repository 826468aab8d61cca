"""Baseline models for benchmarking the neural network."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from jamflow.ml.features import FEATURES, LABEL
from jamflow.ml.scoring import PREDICTION_COLUMN
from jamflow.operators.sampling import FIT, VALIDATION, Split
from jamflow.operators.statistics import (
    Moments,
    cross_products,
    exact_percentiles,
    standardize,
)
from jamflow.scratch import cached


def median_baseline_loss(split: Split) -> float | None:
    """Return the validation MAE of always predicting the lower median of the training labels."""
    with cached(split.only(FIT, VALIDATION).select("split", LABEL)) as labels:
        train_df, val_df = (
            labels.filter(col("split") == name) for name in (FIT, VALIDATION)
        )
        median = exact_percentiles(train_df, ["split"], LABEL, {"median": 50}).first()
        error = F.abs(col(LABEL) - (median["median"] if median else None))
        return val_df.agg(avg(error)).first()[0]


@dataclass(frozen=True)
class LinearModel:
    """Linear model with an intercept and one weight per standardized feature, all in seconds."""

    moments: Moments
    intercept: float
    weights: dict[str, float]

    def transform(self, examples: DataFrame) -> DataFrame:
        """Standardize a feature table and add the prediction column."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        prediction = sum(terms, lit(self.intercept))
        return standardize(examples, self.moments).withColumn(
            PREDICTION_COLUMN, prediction
        )


def fit_ridge(examples: DataFrame, penalty: float = 0.01) -> LinearModel | None:
    """Fit ridge regression, minimizing MSE plus ``penalty`` times the sum of squared weights.

    The L2 penalty keeps the problem well-conditioned for nearly collinear features such as ``x1``
    and ``x2``. The normal equations are built in two passes and solved exactly. Returns ``None``
    for empty input.
    """
    summary, intercept = examples.agg(Moments.aggregate(FEATURES), avg(LABEL)).first()
    moments = Moments.from_row(FEATURES, summary)
    if moments.n == 0:
        return None
    centred = standardize(examples, moments).withColumn(LABEL, col(LABEL) - intercept)
    covariance = cross_products(centred, [*FEATURES, LABEL]) / moments.n
    regularized = covariance[:-1, :-1] + penalty * np.eye(len(FEATURES))
    weights = np.linalg.solve(regularized, covariance[:-1, -1]).tolist()
    return LinearModel(moments, intercept, dict(zip(FEATURES, weights, strict=True)))
