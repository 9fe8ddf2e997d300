"""Linear models fitted with MLlib and applied as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Round coefficients so predictions do not depend on the order in which partitions are summed.
COEFFICIENT_DECIMALS = 6

# Inclusive (min, max) bounds for each feature.
Ranges = dict[str, tuple[float, float]]


def fit_linear(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    feature_cols: Sequence[str],
) -> Column:
    """Fit the estimator to ``label`` and return the linear predictor as a column expression."""
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = estimator.fit(assembled_df)
    intercept, *weights = (
        round(float(value), COEFFICIENT_DECIMALS)
        for value in (model.intercept, *model.coefficients)
    )
    return sum(
        (F.col(name) * weight for name, weight in zip(feature_cols, weights)),
        F.lit(intercept),
    )
