"""Aggregate features used by models and placement plans.

Each function reduces a measurement table to one row per deployment, link or region before any shuffle
or join, so data skew from a high-volume service adds no downstream cost.
Extra grouping columns in ``by``, such as a day, produce one such row per combination of their values.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.numeric import nan_to_null, all_not_null, smoothed_ratio
from fleetplace.schemas import DEPLOYMENT_KEY, LINK_KEY


def traffic_features(traffic: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean, variability and peak of requests per service and region."""
    aggregates = _traffic_aggregates(F.col("requests"), F.col("hour"))
    return (
        traffic.filter(all_not_null(*DEPLOYMENT_KEY))
        .groupBy(*DEPLOYMENT_KEY, *by)
        .agg(*aggregates)
    )


def conditional_traffic_features(
    traffic: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Compute a ``traffic_features`` struct per named condition in one pass. The struct is null if no rows match."""

    def aggregate_if(condition: Column) -> Column:
        aggregates = _traffic_aggregates(
            F.when(condition, F.col("requests")), F.when(condition, F.col("hour"))
        )
        return F.when(F.bool_or(condition), F.struct(*aggregates))

    grouped = traffic.filter(
        all_not_null(*DEPLOYMENT_KEY) & reduce(or_, conditions.values())
    ).groupBy(*DEPLOYMENT_KEY)
    return grouped.agg(
        *(aggregate_if(condition).alias(name) for name, condition in conditions.items())
    )


def mean_demand(traffic: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``avg_requests`` for each service and region with a non-null request count."""
    valid_traffic = traffic.filter(all_not_null(*DEPLOYMENT_KEY, "requests"))
    return valid_traffic.groupBy(*DEPLOYMENT_KEY, *by).agg(
        F.avg("requests").alias("avg_requests")
    )


def pair_latency_features(latency: DataFrame) -> DataFrame:
    """Compute the unrounded mean latency and jitter of each directed region pair."""
    latency_ms = nan_to_null("latency_ms")
    return (
        latency.filter(all_not_null(*LINK_KEY))
        .groupBy(*LINK_KEY)
        .agg(
            F.avg(latency_ms).alias("avg_latency"),
            F.stddev_samp(latency_ms).alias("std_latency"),
        )
    )


def outbound_latency(latency: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mean latency per source region, including same-region probes and ignoring null and NaN values."""
    return (
        latency.filter(all_not_null("region1", "latency_ms") & ~F.isnan("latency_ms"))
        .groupBy(F.col("region1").alias("region"), *by)
        .agg(F.avg("latency_ms").alias("avg_outbound_latency"))
    )


def regions_per_service(deployments: DataFrame) -> DataFrame:
    """Count the distinct regions per service in a placement history or plan."""
    valid_deployments = deployments.filter(all_not_null("service_id"))
    return valid_deployments.groupBy("service_id").agg(
        F.count_distinct("region").alias("num_regions")
    )


def _traffic_aggregates(requests: Column, hour: Column) -> list[Column]:
    mean = F.avg(requests)
    stddev = F.stddev_samp(requests)
    return [
        mean.alias("avg_requests"),
        stddev.alias("std_requests"),
        F.max(requests).alias("max_requests"),
        F.count(hour).alias("num_hours"),
        smoothed_ratio(stddev, mean).alias("cv_requests"),
    ]
