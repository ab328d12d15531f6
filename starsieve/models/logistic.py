"""Logistic regression meta-model that blends the probabilities of base models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.domain.features import LABEL_COL

MAX_ITERATIONS = 2_000
TOLERANCE = 1e-14


@dataclass(frozen=True)
class LogisticBlend:
    intercept: float
    weights: list[float]

    def probability(self, inputs: Sequence[Column]) -> Column:
        margin = self.intercept + sum(
            weight * value for weight, value in zip(self.weights, inputs, strict=True)
        )
        return 1 / (1 + F.exp(-margin))


def fit_logistic(df: DataFrame, input_col: str, num_rows: int) -> LogisticBlend:
    """Fit a logistic regression that minimizes total log loss plus half the squared L2 norm of the weights.

    `input_col` must be an array column. MLlib averages the loss, so `regParam` is set to 1 / num_rows.
    """
    model = LogisticRegression(
        labelCol=LABEL_COL,
        regParam=1 / num_rows,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(df.select(LABEL_COL, array_to_vector(input_col).alias("features")))
    return LogisticBlend(model.intercept, model.coefficients.toArray().tolist())
