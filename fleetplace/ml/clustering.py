"""Cluster services by daily traffic shape so that services with complementary peaks can share capacity."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.calendar import HOURS_PER_DAY
from fleetplace.functions.hashing import DEFAULT_SEED
from fleetplace.functions.numeric import all_not_null
from fleetplace.ml.models import repartition_deterministically
from fleetplace.runtime import broadcast_if_small, materialize, run_concurrently

_MAX_ITERATIONS = 100
# Shape values are fractions of daily traffic, about 0.04 each. Centroids that move less than this have converged.
_CONVERGENCE_TOLERANCE = 1e-5


def traffic_shapes(traffic: DataFrame) -> DataFrame:
    """Return the ``shape`` (hourly means normalized to sum to 1) of each service with data for all 24 hours."""
    means = F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"]
    return (
        traffic.filter(
            all_not_null("service_id", "timestamp") & (F.col("requests") >= 0)
        )
        .groupBy("service_id", F.hour("timestamp").alias("hour"))
        .agg(F.count("*").alias("samples"), F.avg("requests").alias("mean"))
        .groupBy("service_id")
        .agg(
            F.sum("samples").alias("samples"),
            F.sum("mean").alias("per_day"),
            means.alias("means"),
        )
        .filter((F.size("means") == HOURS_PER_DAY) & (F.col("per_day") > 0))
        .select(
            "service_id",
            "samples",
            F.transform("means", lambda mean: mean / F.col("per_day")).alias("shape"),
        )
    )


def cluster_shapes(
    shapes: DataFrame, k: int = 4, num_inits: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each service a k-means ``cluster`` and compute its ``squared_distance`` to the cluster's mean shape.

    K-means can converge to a poor local optimum, so it runs with ``num_inits`` seeds and the lowest-cost model is used.
    """
    points = materialize(shapes).withColumn("features", array_to_vector(F.col("shape")))
    if points.isEmpty():
        assignments = points.withColumn("cluster", F.lit(0))
    else:
        assignments = _fit_best_kmeans(
            points, k, range(seed, seed + num_inits)
        ).transform(points)
    centroids = assignments.groupBy("cluster").agg(
        F.array(*(F.avg(F.col("shape")[hour]) for hour in range(HOURS_PER_DAY))).alias(
            "centre"
        )
    )
    diffs = F.zip_with("shape", "centre", lambda x, mean: x - mean)
    distance = F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x * x)
    return assignments.join(broadcast_if_small(centroids), "cluster").select(
        "service_id", "samples", "cluster", distance.alias("squared_distance")
    )


def _fit_best_kmeans(points: DataFrame, k: int, seeds: range) -> KMeansModel:
    train_df = repartition_deterministically(points, ["service_id"]).select("features")
    estimators = [
        KMeans(
            k=k,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
            predictionCol="cluster",
        )
        for seed in seeds
    ]
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, train_df) for estimator in estimators)
    )
    return min(models, key=lambda model: model.summary.trainingCost)
