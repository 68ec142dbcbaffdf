"""Metrics for evaluating models on holdout data."""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def area_under_roc(scored: DataFrame, label_col: str, probability_col: str) -> float:
    """Return the ROC AUC: the probability that a positive example scores higher than a negative one."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=probability_col, labelCol=label_col
    )
    return evaluator.evaluate(
        scored.withColumn(label_col, F.col(label_col).cast("double"))
    )


def mean_absolute_error(
    scored: DataFrame, label_col: str, prediction_col: str
) -> float | None:
    """Return the mean absolute error, or None if there are no rows."""
    return scored.agg(F.avg(F.abs(F.col(prediction_col) - F.col(label_col)))).first()[0]


def save_metrics(spark: SparkSession, model_dir: str, **metrics: float | None) -> None:
    """Log the metrics and write them as JSON to ``<model_dir>/quality`` for comparison with later models."""
    log.info("quality of the model in %s: %s", model_dir, metrics)
    metric_cols = (
        F.lit(value).cast("double").alias(name) for name, value in metrics.items()
    )
    spark.range(1, numPartitions=1).select(*metric_cols).write.json(
        f"{model_dir}/quality"
    )
