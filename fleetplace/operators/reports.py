"""Summary reports on the catalog, traffic, network latency and placement history.

Reports include duplicate records and negative values, and ignore failed (null or NaN) readings.
Use ``quality.audit`` to count such records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.numeric import nan_to_null, null_to_zero, all_not_null
from fleetplace.schemas import LINK_KEY


def top_services(services: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` services with the highest declared request rate, breaking ties by lowest ID."""
    return services.orderBy(
        F.desc_nulls_last("traffic_volume_rps"), "service_id"
    ).limit(k)


def critical_services(services: DataFrame) -> DataFrame:
    """Return all latency-critical services, busiest first."""
    return (
        services.filter(F.col("latency_critical"))
        .select(
            "service_id",
            "service_name",
            "memory_mb",
            "traffic_volume_rps",
            "dependencies",
        )
        .orderBy(F.desc_nulls_last("traffic_volume_rps"), "service_id")
    )


def class_distribution(df: DataFrame, column: str) -> DataFrame:
    """Count rows per non-null value of ``column``, most frequent first."""
    return value_counts(df, column).orderBy(F.desc("num_rows"), column)


def memory_distribution(services: DataFrame) -> DataFrame:
    """Count services per memory size, smallest size first."""
    return value_counts(services, "memory_mb", "num_services").orderBy("memory_mb")


def value_counts(df: DataFrame, column: str, count_col: str = "num_rows") -> DataFrame:
    """Count rows per non-null value of ``column``. The result is unordered."""
    return (
        df.filter(all_not_null(column))
        .groupBy(column)
        .agg(F.count("*").alias(count_col))
    )


def traffic_by_region(traffic: DataFrame) -> DataFrame:
    """Compute total and mean requests and the distinct service count per region, busiest region first."""
    return (
        traffic.groupBy("region")
        .agg(
            F.sum("requests").alias("total_requests"),
            F.round(F.avg("requests")).alias("avg_hourly_requests"),
            F.count_distinct("service_id").alias("num_services"),
        )
        .orderBy(F.desc_nulls_last("total_requests"), "region")
    )


def peak_hours(traffic: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` hours of the day with the most requests, based on the reported ``hour`` column."""
    return (
        traffic.groupBy("hour")
        .agg(
            F.sum("requests").alias("total_requests"),
            F.round(F.avg("requests")).alias("avg_requests_per_service_region"),
        )
        .orderBy(F.desc_nulls_last("total_requests"), F.asc_nulls_last("hour"))
        .limit(k)
    )


def placement_summary(services: DataFrame, placement: DataFrame) -> DataFrame:
    """Summarize each service's historical region count, mean latency and mean error rate, most regions first."""
    service_stats = placement.groupBy("service_id").agg(
        F.count_distinct("region").alias("num_regions"),
        F.round(F.avg(nan_to_null("avg_latency_ms")), 2).alias("avg_latency_ms"),
        F.round(F.avg(nan_to_null("error_rate")), 4).alias("avg_error_rate"),
    )
    return (
        services.select("service_id", "service_name")
        .join(service_stats, "service_id", "left")
        .withColumn("num_regions", null_to_zero("num_regions"))
        .orderBy(F.desc("num_regions"), "service_name", "service_id")
    )


def pair_latency_summary(latency: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum latency and the sample count for each directed region pair."""
    agg_exprs = [
        F.round(expr, 2).alias(name) for name, expr in _latency_aggregates().items()
    ]
    return (
        latency.groupBy(*LINK_KEY)
        .agg(*agg_exprs, F.count("*").alias("samples"))
        .orderBy(*LINK_KEY)
    )


def high_latency_pairs(latency: DataFrame, threshold_ms: float = 100.0) -> DataFrame:
    """Return the directed region pairs whose unrounded mean latency exceeds the threshold, slowest first."""
    return (
        latency.groupBy(*LINK_KEY)
        .agg(F.avg(nan_to_null("latency_ms")).alias("mean"))
        .filter(nan_to_null("mean") > threshold_ms)
        .select(*LINK_KEY, F.round("mean", 2).alias("avg_latency_ms"))
        .orderBy(F.desc("avg_latency_ms"), *LINK_KEY)
    )


def region_latency_stats(latency: DataFrame) -> DataFrame:
    """Compute latency mean, min, max and sample standard deviation per source region, rounded half to even."""
    aggregates = {
        **_latency_aggregates(),
        "std_latency_ms": F.stddev_samp(nan_to_null("latency_ms")),
    }
    return (
        latency.filter(all_not_null("region1"))
        .groupBy("region1")
        .agg(*(F.bround(expr, 2).alias(name) for name, expr in aggregates.items()))
        .orderBy("region1")
    )


def latency_pivot(
    latency: DataFrame, destinations: Sequence[str] | None = None
) -> DataFrame:
    """Pivot mean latency to one row per source region and one column per destination.

    ``destinations`` defaults to all probed destinations. Hyphens in column names are replaced with underscores.
    """
    valid_probes = latency.filter(
        all_not_null(*LINK_KEY) & nan_to_null("latency_ms").isNotNull()
    )
    means = valid_probes.groupBy(*LINK_KEY).agg(F.avg("latency_ms").alias("mean"))
    matrix = (
        means.groupBy("region1")
        .pivot("region2", destinations and list(destinations))
        .agg(F.first("mean"))
    )
    return matrix.toDF(*(name.replace("-", "_") for name in matrix.columns)).orderBy(
        "region1"
    )


def fleet_summary(
    services: DataFrame, traffic: DataFrame, latency: DataFrame
) -> DataFrame:
    """Return one row with the service count, number of regions with traffic, total requests and mean latency."""
    totals = traffic.agg(
        F.count_distinct("region").alias("num_regions"),
        F.sum("requests").alias("total_traffic"),
    )
    return totals.select(
        services.agg(F.count("*")).scalar().alias("total_services"),
        "num_regions",
        "total_traffic",
        latency.agg(F.round(F.avg(nan_to_null("latency_ms")), 2))
        .scalar()
        .alias("avg_latency"),
    )


def _latency_aggregates() -> dict[str, Column]:
    latency_ms = nan_to_null("latency_ms")
    return {
        "avg_latency_ms": F.avg(latency_ms),
        "min_latency_ms": F.min(latency_ms),
        "max_latency_ms": F.max(latency_ms),
    }
