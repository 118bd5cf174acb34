"""Linear models that are fitted with Spark, persisted to a table and scored as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import log

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparehouse.operators.rows import create_lookup_df
from sparehouse.sources.scratch import eager_checkpoint
from sparehouse.sources.stored import VersionedTable

# Minimum training examples per class. With fewer, the fitted weights would be mostly noise.
MIN_EXAMPLES = 30

_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight for each feature column."""

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)

    def prediction(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the feature columns."""
        return sum(
            (weight * F.col(feature) for feature, weight in self.weights.items()),
            start=F.lit(self.intercept),
        )

    def probability(self) -> Column:
        """Convert the linear predictor from log odds to a probability."""
        return 1 / (1 + F.exp(-self.prediction()))

    def save(self, table: VersionedTable) -> None:
        coefficients = {_INTERCEPT: self.intercept, **self.weights}
        table.overwrite(
            create_lookup_df(
                table.spark, ["term", "weight"], coefficients.items()
            ).coalesce(1)
        )

    @classmethod
    def load(cls, table: VersionedTable) -> LinearModel:
        coefficients = dict(table.read().collect())
        return cls(coefficients.pop(_INTERCEPT), coefficients)


def fit_logistic(df: DataFrame, features: Sequence[str], label_col: str) -> LinearModel:
    """Fit a logistic regression on a boolean label, or just the smoothed base rate if either class is too small.

    Iteratively reweighted least squares needs only a few passes, each aggregated into one small matrix.
    """
    train_df = eager_checkpoint(
        df.select(*features, F.col(label_col).cast("double").alias("label"))
    )
    num_rows, num_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if min(num_positive, num_rows - num_positive) < MIN_EXAMPLES:
        return LinearModel(log((num_positive + 1) / (num_rows - num_positive + 1)))
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    model = GeneralizedLinearRegression(
        family="binomial", regParam=4 / num_rows, tol=1e-4
    ).fit(assembled_df)
    return LinearModel(
        model.intercept,
        dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
    )


def fit_blend(
    df: DataFrame,
    prior: Mapping[str, float],
    label_col: str,
    weight: Column,
    ridge: float,
) -> LinearModel:
    """Fit weighted least squares without an intercept on the features in ``prior``, in a single pass.

    A ridge penalty shrinks the weights towards ``prior``, so the fit is defined for any number of rows.
    """
    products = (
        F.sum(weight * F.col(left) * F.col(right))
        for left in prior
        for right in (*prior, label_col)
    )
    moments = np.array(df.agg(*map(F.zeroifnull, products)).first(), float).reshape(
        len(prior), -1
    )
    regularised_rhs = moments[:, -1] + ridge * np.array(list(prior.values()))
    weights = np.linalg.solve(
        moments[:, :-1] + ridge * np.eye(len(prior)), regularised_rhs
    )
    return LinearModel(0.0, dict(zip(prior, weights.tolist(), strict=True)))
