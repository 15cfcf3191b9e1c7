"""Cluster patients by the *trajectory* of their mean heart rate over the first twelve hours."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.domain import HOUR_COLUMNS
from pulseward.functions.features import is_scored_hour
from pulseward.functions.numeric import is_finite
from pulseward.operators.feature_store import pivot_hours
from pulseward.session import create_literal_df
from pulseward.sources.storage import materialize


def get_rate_trajectories(feature_store: DataFrame) -> DataFrame:
    """Return hourly mean heart rates as ``h1`` to ``h12`` for patients with all twelve hours measured."""
    measured = feature_store.filter(
        is_scored_hour() & (F.col("f_mean") >= 0) & is_finite("f_mean")
    )
    return pivot_hours(measured, ["patient_id"], F.col("f_mean")).dropna()


def cluster_trajectories(
    trajectories: DataFrame, n_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return each patient's k-means cluster and ``distance`` from its centroid.

    ``cluster_no`` is ordered by ascending mean heart rate. With too few trajectories, fewer clusters are returned.
    """
    spark = trajectories.sparkSession
    trajectories = materialize(trajectories.sortWithinPartitions("patient_id"))
    if trajectories.isEmpty():
        return create_literal_df(
            spark, [], "patient_id BIGINT, cluster_no INT, distance DOUBLE"
        )

    points = trajectories.withColumn(
        "features", array_to_vector(F.array(*HOUR_COLUMNS))
    )
    assigned = (
        KMeans(k=n_clusters, initSteps=5, maxIter=100, tol=0.01, seed=seed)
        .fit(points)
        .transform(points)
    )
    means = (
        assigned.groupBy("prediction").agg(F.array(*map(F.avg, HOUR_COLUMNS))).collect()
    )
    sorted_means = sorted(means, key=lambda row: (sum(row[1]), row[1]))
    centroids = create_literal_df(
        spark,
        [
            (cluster, cluster_no, centroid)
            for cluster_no, (cluster, centroid) in enumerate(sorted_means, 1)
        ],
        "prediction INT, cluster_no INT, centre ARRAY<DOUBLE>",
    )
    squared_diffs = [
        (F.col(name) - F.col("centre")[i]) ** 2 for i, name in enumerate(HOUR_COLUMNS)
    ]
    # The centroids are safe to broadcast: there is only one row per cluster.
    with_centroids = assigned.join(F.broadcast(centroids), "prediction")
    return with_centroids.select(
        "patient_id", "cluster_no", F.sqrt(sum(squared_diffs)).alias("distance")
    )
