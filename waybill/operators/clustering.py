"""K-means segmentation on standardised features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.session import run_in_parallel
from waybill.sources.scratch import materialize

RESTARTS = 4
MAX_ITERATIONS = 200


def segment(
    df: DataFrame, features: Sequence[Column], num_clusters: int, order_by: str
) -> DataFrame:
    """Add ``segment``: at most ``num_clusters`` clusters, numbered from 1 by mean ``order_by``.

    Features must not be null. Each is scaled to unit standard deviation, or set to 0 if constant.
    K-means can converge to a poor local optimum, so several seeds are fitted in parallel and the
    model with the lowest training cost is used.
    """
    materialized = materialize(df)
    stat_exprs = (
        F.struct(
            F.avg(feature),
            F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)),
        )
        for feature in features
    )
    feature_stats = materialized.agg(*stat_exprs).first()
    if not any(stddev for _, stddev in feature_stats):
        return materialized.withColumn("segment", F.lit(1))
    scaled = (
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    )
    features_df = materialized.withColumn("_point", array_to_vector(F.array(*scaled)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            featuresCol="_point",
            predictionCol="_cluster",
            k=num_clusters,
            maxIter=MAX_ITERATIONS,
            tol=2e-3,
            seed=seed,
        ).fit(features_df)

    models = run_in_parallel(df.sparkSession, fit, range(RESTARTS))
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    means = clustered.groupBy("_cluster").agg(F.avg(order_by).alias("mean")).collect()
    ranking = [
        row["_cluster"] for row in sorted(means, key=lambda row: (row.mean, row[0]))
    ]
    segment_id = F.array_position(F.lit(ranking), F.col("_cluster")).cast("int")
    return clustered.select(*df.columns, segment_id.alias("segment"))
