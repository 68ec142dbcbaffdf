"""Customer clustering by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.learning.linear import log_size
from tallyhouse.plans.warehouse import open_star
from tallyhouse.reports.customers import compute_rfm_metrics
from tallyhouse.sources.exports import EXPORTED_AT
from tallyhouse.sources.scratch import materialize, scratch_path


def _with_feature_vector(rfm_df: DataFrame) -> DataFrame:
    """Add the feature vector, log-scaling frequency and spend so a few resellers do not dominate the clusters."""
    features = F.array(
        F.col("recency_days").cast("double"), F.log("frequency"), log_size("monetary")
    )
    return rfm_df.withColumn("point", array_to_vector(features))


def fit_kmeans(
    rfm_df: DataFrame, num_clusters: int = 5, seed: int = 1
) -> PipelineModel:
    """Standardise ``compute_rfm_metrics`` output and fit k-means. The model includes the scaler and centroids."""
    scaler = StandardScaler(inputCol="point", outputCol="scaled", withMean=True)
    kmeans = KMeans(
        featuresCol="scaled",
        predictionCol="cluster_id",
        k=num_clusters,
        seed=seed,
        tol=0.01,
    )
    return Pipeline(stages=[scaler, kmeans]).fit(_with_feature_vector(rfm_df))


def with_cluster_id(model: PipelineModel, rfm_df: DataFrame) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid."""
    return model.transform(_with_feature_vector(rfm_df)).drop("point", "scaled")


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    today: date = EXPORTED_AT.date(),
) -> DataFrame:
    """Assign each customer to one of five clusters and save the fitted scaler and centroids to ``model_dir``."""
    rfm_df = materialize(compute_rfm_metrics(open_star(spark, data_dir), today))
    if rfm_df.isEmpty():
        return rfm_df.withColumn("cluster_id", F.lit(0))
    model = fit_kmeans(rfm_df)
    model.save(model_dir or scratch_path(spark, "model"))
    return with_cluster_id(model, rfm_df)


def assign_clusters(
    spark: SparkSession, data_dir: str, model_dir: str, today: date
) -> DataFrame:
    """Assign new and existing customers to the nearest cluster of a saved model, without retraining."""
    return with_cluster_id(
        PipelineModel.load(model_dir),
        compute_rfm_metrics(open_star(spark, data_dir), today),
    )
