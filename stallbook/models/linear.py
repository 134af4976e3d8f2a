"""Linear models fitted with MLlib and evaluated as plain column expressions."""

import logging
import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.money import coalesce_zero

Features = Mapping[str, Column]

# Light regularization to stabilize the coefficients of sparse and collinear features.
_REG_PARAM = 0.001

_log = logging.getLogger(__name__)


class LinearModel(NamedTuple):
    """An intercept and weights keyed by feature name. Null features are treated as 0."""

    intercept: float
    weights: dict[str, float]

    def value(self, features: Features) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = (
            _to_numeric_feature(features[name]) * weight
            for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self, features: Features) -> Column:
        """Return the positive-class probability for a model from ``fit_logistic_regression``."""
        return 1 / (1 + F.exp(-self.value(features)))


def fit_linear_regression(
    training_data: DataFrame, features: Features, label: Column
) -> LinearModel:
    """Fit a least-squares regression in a single pass over the training data."""
    return _fit(
        LinearRegression(solver="normal", regParam=_REG_PARAM),
        training_data,
        features,
        label,
    )


def fit_logistic_regression(
    training_data: DataFrame, features: Features, label: Column
) -> LinearModel:
    """Fit a logistic regression on a boolean label."""
    return _fit(
        LogisticRegression(regParam=_REG_PARAM, tol=1e-4),
        training_data,
        features,
        label,
    )


def fit_poisson_regression(
    training_data: DataFrame, features: Features, count: Column
) -> LinearModel:
    """Fit a Poisson regression with a log link. The intercept is -inf if no count is positive."""
    if training_data.filter(count > 0).isEmpty():
        return LinearModel(-math.inf, {})
    estimator = GeneralizedLinearRegression(
        family="poisson", regParam=_REG_PARAM, tol=1e-3
    )
    return _fit(estimator, training_data, features, count)


def _to_numeric_feature(feature: Column) -> Column:
    return coalesce_zero(feature.cast("double"))


def _fit(
    estimator: LinearRegression | LogisticRegression | GeneralizedLinearRegression,
    training_data: DataFrame,
    features: Features,
    label: Column,
) -> LinearModel:
    vector = array_to_vector(F.array(*map(_to_numeric_feature, features.values())))
    dataset = training_data.select(
        vector.alias("features"), label.cast("double").alias("label")
    )
    if dataset.isEmpty():
        _log.warning(
            "there is no history to learn from, so all rows get the same answer"
        )
        return LinearModel(0.0, {})
    model = estimator.fit(dataset)
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(features, weights)))
