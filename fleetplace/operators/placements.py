"""Analyses of service placement history, on its own and joined with traffic.

Records are first aggregated to one row per service, region and day. This bounds the size of each service's
window partitions and collected arrays by regions * days, regardless of how often the service was reported.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetplace.functions.calendar import DAYS_PER_WEEK, day_of
from fleetplace.functions.literals import name_array
from fleetplace.functions.numeric import (
    finite_or_null,
    is_finite,
    null_to_zero,
    all_not_null,
    rounded_latency,
    total,
)
from fleetplace.operators.traffic import daily_requests, hourly_requests
from fleetplace.runtime import materialize
from fleetplace.schemas import DEPLOYMENT_KEY


def daily_deployments(placement: DataFrame) -> DataFrame:
    """Aggregate placement records to one row per service, region and ``day``.

    Each row has the maximum ``instances`` and the means of the valid ``avg_latency_ms`` and
    ``error_rate`` values. An aggregate is null if it has no valid input.
    """
    error_rate = F.col("error_rate")
    return (
        placement.filter(all_not_null(*DEPLOYMENT_KEY, "timestamp"))
        .groupBy(*DEPLOYMENT_KEY, day_of().alias("day"))
        .agg(
            F.max("instances").alias("instances"),
            F.avg(finite_or_null("avg_latency_ms")).alias("avg_latency_ms"),
            F.avg(F.when(error_rate.between(0, 1), error_rate)).alias("error_rate"),
        )
    )


def filter_latest_day(df: DataFrame) -> DataFrame:
    """Keep the rows from each service's latest ``day``. Expects at most one row per service, region and day."""
    latest_day = F.max("day").over(Window.partitionBy("service_id"))
    return (
        df.withColumn("is_latest", F.col("day") == latest_day)
        .filter("is_latest")
        .drop("is_latest")
    )


def current_deployments(placement: DataFrame) -> DataFrame:
    """Return each service's deployments on its latest reported day, with that day's maximum ``instances``."""
    return filter_latest_day(
        daily_deployments(placement).select(*DEPLOYMENT_KEY, "day", "instances")
    )


def daily_resource_usage(placement: DataFrame, services: DataFrame) -> DataFrame:
    """Sum instances, CPU and memory per day and region, using instance sizes from the service catalog.

    ``unsized_instances`` counts those excluded from the CPU or memory total because their size is unknown or unlimited.
    """
    instances = F.col("instances")
    cores = finite_or_null("cpu_cores")
    return (
        daily_deployments(placement)
        .join(services, "service_id", "left")
        .groupBy("day", "region")
        .agg(
            F.count("*").alias("deployments"),
            total(instances).alias("instances"),
            total(instances * cores).alias("cpu_cores"),
            total(instances * F.col("memory_mb")).alias("memory_mb"),
            total(instances, where=cores.isNull() | ~all_not_null("memory_mb")).alias(
                "unsized_instances"
            ),
        )
    )


def placement_stints(placement: DataFrame) -> DataFrame:
    """Find the periods of consecutive days during which a service ran in a region."""
    # Gaps and islands: the date minus the row number is constant within a run of consecutive days.
    run_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy(*DEPLOYMENT_KEY).orderBy("day")
    )
    return (
        daily_deployments(placement)
        .withColumn("run", run_id)
        .groupBy(*DEPLOYMENT_KEY, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("num_days"),
            F.sum(null_to_zero("instances")).alias("instance_days"),
            F.max(null_to_zero("instances")).alias("max_instances"),
        )
        .drop("run")
    )


def daily_placement_churn(placement: DataFrame) -> DataFrame:
    """Count the services added, kept and removed per day and region, relative to their previous reported day."""
    previous_hosts = F.lag("hosts").over(
        Window.partitionBy("service_id").orderBy("day")
    )
    is_hosted = F.array_contains("hosts", F.col("region"))
    was_hosted = F.array_contains("previous_hosts", F.col("region"))
    return (
        _daily_hosts(placement)
        .withColumn("previous_hosts", F.coalesce(previous_hosts, name_array([])))
        .withColumn("region", F.explode(F.array_union("hosts", "previous_hosts")))
        .groupBy("day", "region")
        .agg(
            F.count_if(is_hosted & ~was_hosted).alias("added_services"),
            F.count_if(is_hosted & was_hosted).alias("kept_services"),
            F.count_if(~is_hosted).alias("removed_services"),
        )
    )


def move_effects(placement: DataFrame, days: int = DAYS_PER_WEEK) -> DataFrame:
    """Summarize the latency change after service moves, per ``from_region`` and ``to_region``.

    A move is a day with exactly one host removed and one added since the service's previous reported day.
    Mean latency in the old region over the preceding ``days`` is compared with that in the new region over an
    equally long window starting on the move day. Moves with no readings in one or both windows are excluded.
    """
    latency_ms = finite_or_null("avg_latency_ms")
    day_number = F.unix_date("day")
    daily_latency = (
        placement.filter(all_not_null(*DEPLOYMENT_KEY, "timestamp"))
        .groupBy(*DEPLOYMENT_KEY, day_of().alias("day"))
        .agg(F.sum(latency_ms).alias("total_ms"), F.count(latency_ms).alias("readings"))
    )
    previous_hosts = F.lag("hosts").over(
        Window.partitionBy("service_id").orderBy(day_number)
    )
    removed = F.array_except("previous.region", "hosts.region")
    added = F.array_except("hosts.region", "previous.region")

    def collect_hosts(offset: int) -> Column:
        window = (
            Window.partitionBy("service_id")
            .orderBy(day_number)
            .rangeBetween(offset, offset + days - 1)
        )
        return F.collect_list("hosts").over(window)

    def mean_latency(period_col: str, region_col: str) -> Column:
        stats = F.filter(
            F.flatten(period_col), lambda host: host["region"] == F.col(region_col)
        )
        sums = (
            F.aggregate(stats[name], F.lit(0.0), lambda acc, x: acc + null_to_zero(x))
            for name in ("total_ms", "readings")
        )
        return F.try_divide(*sums)

    moves = (
        daily_latency.repartition("service_id")
        .groupBy("service_id", "day")
        .agg(F.collect_list(F.struct("region", "total_ms", "readings")).alias("hosts"))
        .withColumns(
            {
                "previous": previous_hosts,
                "earlier": collect_hosts(-days),
                "later": collect_hosts(0),
            }
        )
        .filter((F.array_size(removed) == 1) & (F.array_size(added) == 1))
        .withColumns({"from_region": F.get(removed, 0), "to_region": F.get(added, 0)})
        .withColumns(
            {
                "before": mean_latency("earlier", "from_region"),
                "after": mean_latency("later", "to_region"),
            }
        )
        .filter(all_not_null("before", "after"))
    )
    latency_change = F.col("after") - F.col("before")
    return moves.groupBy("from_region", "to_region").agg(
        F.count("*").alias("num_moves"),
        F.count_if(rounded_latency(latency_change) < 0).alias("num_faster"),
        F.avg("before").alias("mean_before_ms"),
        F.avg("after").alias("mean_after_ms"),
        F.avg(latency_change).alias("mean_change_ms"),
    )


def traffic_locality(traffic: DataFrame, placement: DataFrame) -> DataFrame:
    """Sum requests per day and region by whether the service was hosted locally, only remotely, or not yet placed.

    This is an as-of join. Placements and daily traffic are unioned and the last known hosts are forward-filled
    per service, so each traffic row matches at most one placement.
    """
    as_of_window = (
        Window.partitionBy("service_id")
        .orderBy("day", F.col("hosts").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_local = F.array_contains("hosts_in_force", F.col("region"))
    return (
        daily_requests(traffic)
        .unionByName(_daily_hosts(placement), allowMissingColumns=True)
        .withColumn(
            "hosts_in_force", F.last("hosts", ignorenulls=True).over(as_of_window)
        )
        .filter(all_not_null("requests"))
        .groupBy("day", "region")
        .agg(
            total("requests", where=is_local).alias("local_requests"),
            total("requests", where=~is_local).alias("remote_requests"),
            total("requests", where=is_local.isNull()).alias("unplaced_requests"),
        )
    )


def instance_rightsizing(
    placement: DataFrame,
    traffic: DataFrame,
    services: DataFrame,
    requests_per_core: float = 2000.0,
) -> DataFrame:
    """Compare each deployment's instance count on the latest day with the count needed for peak load.

    Peak load is the 95th percentile of hourly requests. One core serves ``requests_per_core`` requests per hour.
    """
    valid_placement = placement.filter(all_not_null(*DEPLOYMENT_KEY, "instances"))
    # Filtering on the latest day as a literal lets the scan skip the files for earlier days.
    latest_day = valid_placement.agg(day_of(F.max("timestamp"))).first()[0]
    cores = F.col("cpu_cores")
    deployments = materialize(
        daily_deployments(
            valid_placement.filter(
                F.col("timestamp") >= F.lit(latest_day).cast("timestamp_ntz")
            )
        )
        .join(services.filter(is_finite(cores) & (cores > 0)), "service_id")
        .select(*DEPLOYMENT_KEY, "instances", "cpu_cores")
    )
    hourly_traffic = hourly_requests(traffic).join(deployments, DEPLOYMENT_KEY, "semi")
    needed_instances = F.greatest(
        F.ceil(F.col("p95_requests") / (requests_per_core * cores)), F.lit(1)
    )
    return (
        deployments.join(_p95_hourly_requests(hourly_traffic), DEPLOYMENT_KEY, "left")
        .withColumn("p95_requests", null_to_zero("p95_requests"))
        .select(
            *DEPLOYMENT_KEY,
            "instances",
            "p95_requests",
            needed_instances.alias("needed_instances"),
            ((F.col("instances") - needed_instances) * cores).alias("surplus_cores"),
        )
    )


def service_reliability(
    placement: DataFrame, traffic: DataFrame, availability_slo: float = 0.99
) -> DataFrame:
    """Compute each service's availability and latency, weighted by its deployments' request counts.

    ``bad_days`` counts the days on which availability was below ``availability_slo``.
    """
    requests = F.col("requests")
    daily_totals = (
        daily_deployments(placement)
        .filter(all_not_null("error_rate", "avg_latency_ms"))
        .join(daily_requests(traffic.filter(requests > 0)), [*DEPLOYMENT_KEY, "day"])
        .groupBy("service_id", "day")
        .agg(
            F.sum(requests).alias("requests"),
            F.sum(requests * F.col("error_rate")).alias("failed"),
            F.sum(requests * F.col("avg_latency_ms")).alias("waited_ms"),
        )
    )
    return daily_totals.groupBy("service_id").agg(
        F.sum(requests).alias("total_requests"),
        F.sum("failed").alias("failed_requests"),
        _availability(F.sum("failed"), F.sum(requests)).alias("availability"),
        (F.sum("waited_ms") / F.sum(requests)).alias("avg_latency_ms"),
        F.count_if(_availability(F.col("failed"), requests) < availability_slo).alias(
            "bad_days"
        ),
    )


def _availability(failed: Column, requests: Column) -> Column:
    return 1 - failed / requests


def _daily_hosts(placement: DataFrame) -> DataFrame:
    """Collect each service's distinct regions into a ``hosts`` array for each reported day."""
    # Partition by service only, so downstream per-service windows need no extra shuffle.
    deployments = daily_deployments(placement).repartition("service_id")
    return deployments.groupBy("service_id", "day").agg(
        F.collect_list("region").alias("hosts")
    )


def _p95_hourly_requests(hourly_traffic: DataFrame) -> DataFrame:
    """Compute the nearest-rank 95th percentile of each deployment's hourly requests."""
    window = Window.partitionBy(*DEPLOYMENT_KEY).orderBy("requests")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        hourly_traffic.withColumn(
            "is_p95",
            F.row_number().over(window)
            == F.ceil(95 * F.count("*").over(full_window) / 100),
        )
        .filter("is_p95")
        .select(*DEPLOYMENT_KEY, F.col("requests").alias("p95_requests"))
    )
