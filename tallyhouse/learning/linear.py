"""Generalized linear models on a few dense features. Training takes only a few passes, regardless of data size."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import scratch_table

# Default train/test split: train on data available before this time, test on orders placed at or after it.
TRAINING_CUTOFF = datetime(2018, 1, 1)

LinearModel = GeneralizedLinearRegressionModel

_L2_REG_PARAM = 1e-2
_PRIOR_WEIGHT = 1e-3


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip ``value`` to ``[lower, upper]``. Preserves nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def log_size(value: Column | str) -> Column:
    """Return ``ln(1 + value)``, treating null and negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def fit(
    df: DataFrame, features: Sequence[Column], label: Column, family: str
) -> LinearModel:
    """Fit a logistic (family ``binomial``) or linear (``gaussian``) regression. Null features are imputed as 0.

    A prior of one low-weight example per class keeps the fit well-defined on empty or single-class training data.
    """
    examples = df.select(
        _to_feature_array(features).alias("features"),
        label.cast("double").alias("label"),
    )
    prior = df.sparkSession.range(2, numPartitions=1).select(
        F.lit([0.0] * len(features)), F.col("id").cast("double"), F.lit(_PRIOR_WEIGHT)
    )
    with scratch_table(examples) as materialized:
        weighted = materialized.withColumn("weight", F.lit(1.0)).union(prior)
        estimator = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=_L2_REG_PARAM, tol=1e-2
        )
        return estimator.fit(
            weighted.withColumn("features", array_to_vector("features"))
        )


def predict(model: LinearModel, df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Apply the model to ``df``, adding a ``prediction`` column."""
    return model.transform(
        df.withColumn("features", array_to_vector(_to_feature_array(features)))
    ).drop("features")


def _to_feature_array(features: Sequence[Column]) -> Column:
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )
