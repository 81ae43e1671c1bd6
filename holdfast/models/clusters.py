"""Behavioural customer segmentation using k-means rather than fixed thresholds."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED
from holdfast.models.dataset import ModelData
from holdfast.models.encoding import Encoding
from holdfast.models.training import laid_out, drop_training_summary
from holdfast.reporting import report
from holdfast.sources.namespaces import Namespace
from holdfast.sources.scratch import materialize


def behaviour_clusters(
    data: ModelData,
    k: int = 4,
    seed: int = DEFAULT_SEED,
    checks: Namespace | None = None,
) -> DataFrame:
    """Return each customer's ``cluster``, numbered by descending size, and squared distance to its centroid.

    Clustering uses the z-scores of the numeric features. Sizes and centroids are reported as ``cluster_centres``.
    """
    encoding = Encoding().standardized_on(data.train)
    assignments = _assign_clusters(data.rows, encoding, k, seed)

    # The unpartitioned window only sees one row per cluster, so at most k rows.
    size_window = Window.orderBy(F.count("*").desc(), F.min("customer_id"))
    clusters = materialize(
        assignments.groupBy("prediction").agg(
            F.row_number().over(size_window).alias("cluster"),
            F.count("*").alias("customers"),
            vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"),
        )
    )
    centroid_cols = [
        F.round(F.col("centre")[index], 2).alias(name)
        for index, name in enumerate(encoding.names)
    ]
    report(
        {"cluster_centres": clusters.select("cluster", "customers", *centroid_cols)},
        checks,
    )

    squared_diffs = F.zip_with(
        vector_to_array(F.col("features")), "centre", lambda a, b: (a - b) * (a - b)
    )
    squared_distance = F.aggregate(
        squared_diffs, F.lit(0.0), lambda acc, x: acc + x
    ).alias("squared_distance")
    return assignments.join(F.broadcast(clusters), "prediction").select(
        "customer_id", "cluster", squared_distance
    )


def _assign_clusters(df: DataFrame, encoding: Encoding, k: int, seed: int) -> DataFrame:
    """Return each customer's feature vector as ``features`` and cluster index as ``prediction``."""
    points = df.select(
        "customer_id", array_to_vector(encoding.values()).alias("features")
    )
    # Spark's k-means fails with fewer distinct points than clusters. The HLL sketch is exact at such low cardinality.
    approx_distinct = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(encoding.values()))
    )
    n_rows, n_distinct = df.agg(F.count("*"), approx_distinct).first()
    if min(k, n_distinct) == 1:
        return points.withColumn("prediction", F.lit(0))
    # Using k initialization steps finds k distinct points even if nearly all customers have identical features.
    estimator = KMeans(
        k=min(k, n_distinct), seed=seed, initSteps=k, maxIter=100, tol=1e-2
    )
    with laid_out(df, n_rows, encoding) as examples:
        return drop_training_summary(estimator.fit(examples)).transform(points)
