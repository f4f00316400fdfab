"""Linear models stored as named weights, so that scoring is a native column expression."""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, greatest, least, lit

from stayledger.functions.columns import coalesce_zero

INTERCEPT = "intercept"


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value so outliers such as a mistyped year cannot skew a fit. Null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def fit_weights(
    estimator: Estimator, df: DataFrame, features: Mapping[str, Column], label: Column
) -> dict[str, float]:
    """Fit the estimator and return the intercept and feature weights. ``df`` must not be empty."""
    vector = array_to_vector(array(*map(_as_double, features.values())))
    model = estimator.fit(
        df.select(vector.alias("features"), _as_double(label).alias("label"))
    )
    weights = dict(zip(features, model.coefficients.toArray().tolist()))
    return {INTERCEPT: model.intercept, **weights}


def linear_score(
    weights: Mapping[str, float], features: Mapping[str, Column]
) -> Column:
    """Return the intercept plus the weighted sum of the features, skipping any without a weight."""
    terms = (
        weights[name] * _as_double(features[name])
        for name in features
        if name in weights
    )
    return sum(terms, lit(weights.get(INTERCEPT, 0.0)))


def _as_double(feature: Column) -> Column:
    return coalesce_zero(feature.cast("double"))
