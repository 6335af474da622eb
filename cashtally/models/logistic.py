"""Logistic regression that scores rows with a native column expression."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtally.session import materialize

# Rounding is negligible for the fit but hides nondeterminism from the gradient summation order.
_DECIMALS = 4


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model with non-negative weights."""

    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[Column], label: Column
    ) -> "Logistic":
        """Fit the model to `df`, falling back to the base rate unless both classes are present.

        Identical examples are aggregated first, so binned features keep the fit cheap at any scale.
        """
        aggregated = (
            df.groupBy(
                F.array(*features).alias("values"), label.cast("double").alias("label")
            )
            .count()
            .withColumn(
                "features", array_to_vector(F.col("values").cast("array<double>"))
            )
        )
        training_df = materialize(aggregated)
        class_counts = dict(training_df.groupBy("label").sum("count").collect())
        if len(class_counts) < 2:
            odds = (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
            return cls(math.log(odds), (0.0,) * len(features))
        model = LogisticRegression(
            weightCol="count",
            regParam=1 / sum(class_counts.values()),
            standardization=False,
            lowerBoundsOnCoefficients=DenseMatrix(
                1, len(features), [0.0] * len(features)
            ),
            tol=1e-5,
        ).fit(training_df)
        weights = tuple(
            round(float(weight), _DECIMALS) for weight in model.coefficients
        )
        return cls(round(model.intercept, _DECIMALS), weights)

    def probability(self, features: Sequence[Column]) -> Column:
        """Return the positive-class probability. `features` must be in the order given to `fit`."""
        log_odds = sum(
            (w * x for w, x in zip(self.weights, features)), F.lit(self.intercept)
        )
        return 1 / (1 + F.exp(-log_odds))
