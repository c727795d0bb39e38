"""Analyses of recorded traffic over time.

Raw counts are first aggregated by hour or day. This bounds the size of each service's window partitions by the
time range, regardless of how many front ends report for it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetplace.functions.calendar import DAYS_PER_WEEK, day_of, hour_start, week_start
from fleetplace.functions.numeric import (
    finite_or_null,
    null_to_zero,
    all_not_null,
    total,
)
from fleetplace.runtime import broadcast_if_small, parallelism
from fleetplace.schemas import DEPLOYMENT_KEY

# HyperLogLog sketches of 2**14 registers have a standard error of 0.8%.
SKETCH_BITS = 14
# A task that aggregates by hour and then sorts holds two hash tables and a sort buffer. Give it a fraction of the
# usual shuffle partition, unless that leaves too few rows to justify the task startup overhead.
_PARTS_PER_PARTITION = 6
_FEWEST_ROWS_PER_TASK = 100_000


def hourly_requests(traffic: DataFrame, *extra_keys: Column) -> DataFrame:
    """Sum ``requests`` per service, region, clock hour (``hour_start``) and any ``extra_keys``."""
    return (
        traffic.filter(all_not_null(*DEPLOYMENT_KEY, "requests", "timestamp"))
        .groupBy(*DEPLOYMENT_KEY, hour_start().alias("hour_start"), *extra_keys)
        .agg(F.sum("requests").alias("requests"))
    )


def daily_requests(traffic: DataFrame) -> DataFrame:
    """Sum ``requests`` per service, region and ``day``."""
    return (
        traffic.filter(all_not_null(*DEPLOYMENT_KEY, "requests", "timestamp"))
        .groupBy(*DEPLOYMENT_KEY, day_of().alias("day"))
        .agg(F.sum("requests").alias("requests"))
    )


def rolling_service_traffic(traffic: DataFrame) -> DataFrame:
    """Compute each service's daily requests, trailing seven-day total and week-over-week growth."""
    service_window = Window.partitionBy("service_id").orderBy(F.unix_date("day"))
    current_week_window = service_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    previous_week_window = service_window.rangeBetween(
        1 - 2 * DAYS_PER_WEEK, -DAYS_PER_WEEK
    )
    current_total = F.col("week_requests")
    previous_total = F.col("previous_week_requests")
    return (
        traffic.filter(all_not_null("service_id", "requests", "timestamp"))
        .groupBy("service_id", day_of().alias("day"))
        .agg(F.sum("requests").alias("daily_requests"))
        .withColumns(
            {
                "week_requests": F.sum("daily_requests").over(current_week_window),
                "previous_week_requests": null_to_zero(
                    F.sum("daily_requests").over(previous_week_window)
                ),
            }
        )
        .withColumn(
            "growth_pct",
            F.when(
                previous_total > 0,
                100.0 * (current_total - previous_total) / previous_total,
            ),
        )
    )


def traffic_anomalies(
    traffic: DataFrame, min_samples: int = 8, max_deviations: float = 6.0
) -> DataFrame:
    """Detect the hours in which a deployment's traffic was an outlier for that hour of the day.

    The baseline is the median over all days. Distance from it is measured in median absolute deviations (MAD),
    so a spike cannot mask itself by inflating the threshold.
    """
    hour_window = Window.partitionBy(*DEPLOYMENT_KEY, "hour")
    deviation = F.col("requests") - F.col("median_requests")
    mad = F.col("median_deviation")
    return (
        hourly_requests(
            _repartition_by_deployment_hour(traffic), F.hour("timestamp").alias("hour")
        )
        .withColumn("num_peers", F.count("*").over(hour_window))
        .filter(F.col("num_peers") >= min_samples)
        .withColumn("median_requests", F.median("requests").over(hour_window))
        .withColumn("median_deviation", F.median(F.abs(deviation)).over(hour_window))
        .filter((mad > 0) & (F.abs(deviation) > max_deviations * mad))
        .withColumn("direction", F.when(deviation > 0, "spike").otherwise("drop"))
        .drop("hour", "num_peers")
    )


def approx_active_services(traffic: DataFrame) -> DataFrame:
    """Estimate the number of distinct services with traffic per region, daily and over the trailing week.

    The weekly estimate is a union of the daily sketches, so the traffic is scanned only once.
    """
    trailing_week = (
        Window.partitionBy("region")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    return (
        traffic.filter(
            all_not_null(*DEPLOYMENT_KEY, "timestamp") & (F.col("requests") > 0)
        )
        .groupBy("region", day_of().alias("day"))
        .agg(
            F.count("*").alias("samples"),
            F.hll_sketch_agg("service_id", SKETCH_BITS).alias("sketch"),
        )
        .select(
            "region",
            "day",
            "samples",
            F.hll_sketch_estimate("sketch").alias("daily_services"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_week)).alias(
                "weekly_services"
            ),
        )
    )


def cost_rollup(traffic: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute weekly traffic cost, with subtotals per region and provider and a grand total."""
    weekly_traffic = (
        traffic.filter(all_not_null("region", "requests", "timestamp"))
        .groupBy(*DEPLOYMENT_KEY, week_start().alias("week_start"))
        .agg(F.sum("requests").alias("requests"))
        .join(broadcast_if_small(regions), "region", "left")
        .withColumn("provider", F.coalesce("provider", F.lit("unknown")))
    )
    # A rollup of empty input has no grand total. A null placeholder row guarantees one; its subtotals are dropped.
    placeholder = traffic.sparkSession.range(1).select(
        F.lit(None).cast("long").alias("requests")
    )
    price = finite_or_null("cost_per_request")
    level = F.get(
        F.lit(["week", "region", "provider", "total"]), F.bit_count(F.grouping_id())
    )
    aggregates = {
        "total_requests": total("requests"),
        "total_cost": total(F.col("requests") * price),
        "unpriced_requests": total("requests", where=price.isNull()),
        "num_services": F.count_distinct("service_id"),
    }
    return (
        weekly_traffic.unionByName(placeholder, allowMissingColumns=True)
        .rollup("provider", "region", "week_start")
        .agg(
            level.alias("level"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .filter(all_not_null("provider") | (F.col("level") == "total"))
        .select("level", "provider", "region", "week_start", *aggregates)
    )


def _repartition_by_deployment_hour(traffic: DataFrame) -> DataFrame:
    """Repartition by deployment and hour of the day, so the hourly aggregation and its window share one shuffle.

    Pre-aggregation does not help when there is one record per deployment and hour. It is only applied to partitions
    with more than twice as many rows as distinct keys, which can happen when a service has many front ends.
    """
    counts = traffic.filter(
        all_not_null(*DEPLOYMENT_KEY, "requests", "timestamp")
    ).select(*DEPLOYMENT_KEY, "timestamp", "requests")
    partition_keys = [*DEPLOYMENT_KEY, F.hour("timestamp")]
    max_partitions = _PARTS_PER_PARTITION * parallelism(traffic.sparkSession)
    partition_id = F.pmod(F.hash(*partition_keys), max_partitions)
    num_keys = F.approx_count_distinct(F.xxhash64(*DEPLOYMENT_KEY, hour_start()), 0.15)
    stats = (
        counts.groupBy(partition_id.alias("part"))
        .agg(F.count("*").alias("size"), num_keys.alias("hours"))
        .collect()
    )
    if skewed_ids := [row.part for row in stats if row.size > 2 * row.hours]:
        aggregated = hourly_requests(
            counts.filter(partition_id.isin(skewed_ids))
        ).withColumnRenamed("hour_start", "timestamp")
        counts = counts.filter(~partition_id.isin(skewed_ids)).unionByName(aggregated)
    num_partitions = min(
        max_partitions, sum(row.size for row in stats) // _FEWEST_ROWS_PER_TASK + 1
    )
    return counts.repartition(num_partitions, *partition_keys)
