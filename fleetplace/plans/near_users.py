"""Planners that select each service's host regions by expected user latency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetplace.functions.literals import name_array
from fleetplace.functions.numeric import rounded_latency
from fleetplace.operators.regions import filter_priced_regions, region_names
from fleetplace.plans.routing import DEFAULT_BUDGET_MS, Routes
from fleetplace.plans.rules import CRITICAL_REGIONS, OTHER_REGIONS, target_region_count
from fleetplace.runtime import evaluate_once
from fleetplace.schemas import DEPLOYMENT_KEY


def build_cost_aware_plan(
    services: DataFrame,
    routes: Routes,
    regions: DataFrame,
    budget_ms: float = DEFAULT_BUDGET_MS,
    k_critical: int = CRITICAL_REGIONS,
    k_other: int = OTHER_REGIONS,
) -> DataFrame:
    """Place each service in the cheapest regions within the latency budget; fill remaining slots by lowest latency."""
    rank_window = Window.partitionBy("service_id").orderBy(
        F.when(F.col("within_budget"), F.col("cost_per_request")).asc_nulls_last(),
        "user_latency_ms",
        "cost_per_request",
        "region",
    )
    return (
        routes.user_latencies(filter_priced_regions(regions))
        .withColumn("within_budget", F.col("user_latency_ms") <= budget_ms)
        .withColumn("slot", F.row_number().over(rank_window))
        .filter(F.col("slot") <= max(k_critical, k_other))
        .join(services.select("service_id", "latency_critical"), "service_id")
        .filter(F.col("slot") <= target_region_count(k_critical, k_other))
        .select(
            "service_id",
            "slot",
            "region",
            "user_latency_ms",
            "cost_per_request",
            "within_budget",
        )
    )


def cost_latency_frontier(routes: Routes, regions: DataFrame) -> DataFrame:
    """Return each service's Pareto-optimal regions by cost and user latency.

    A region is dominated if another has lower latency at no higher cost, or equal latency at a lower cost.
    A running minimum ordered by cost detects this without pairwise comparisons.
    """
    candidate = F.struct("user_latency_ms", "cost_per_request")
    running_min = F.min(candidate).over(
        Window.partitionBy("service_id").orderBy("cost_per_request")
    )
    return (
        routes.user_latencies(filter_priced_regions(regions))
        .withColumn("is_unbeaten", candidate == running_min)
        .filter("is_unbeaten")
        .select(*DEPLOYMENT_KEY, "user_latency_ms", "cost_per_request")
    )


def greedy_placement(
    routes: Routes, regions: DataFrame, min_gain_ms: float = 5.0, max_steps: int = 4
) -> DataFrame:
    """Greedily add regions to each service while user latency improves by more than ``min_gain_ms``.

    Demand is aggregated into one row per service, so all steps run in the same task without another shuffle.
    """
    host_names = region_names(regions)
    origin = F.struct(
        F.col("avg_requests").alias("requests"),
        F.transform(name_array(host_names), routes.latency_to).alias("to_hosts"),
    )
    services = routes.demand.groupBy("service_id").agg(
        F.sort_array(F.collect_list(origin)).alias("origins"),
        F.sum("avg_requests").alias("requests"),
        F.array().cast("array<struct<latency_ms: double, host: int>>").alias("steps"),
    )
    for step in range(min(max_steps, len(host_names))):
        services = _add_next_best_host(services, host_names, step, min_gain_ms)
    return services.select(
        "service_id", F.posexplode("steps").alias("position", "added")
    ).select(
        "service_id",
        (F.col("position") + 1).alias("step"),
        F.get(name_array(host_names), "added.host").alias("region"),
        F.col("added.latency_ms").alias("user_latency_ms"),
    )


def _add_next_best_host(
    services: DataFrame, host_names: Sequence[str], step: int, min_gain_ms: float
) -> DataFrame:
    """Append the unused host that minimizes user latency to ``steps`` for each service that has not converged."""
    hosts = F.col("steps.host")
    min_latencies = F.transform(
        "origins",
        lambda origin: F.array_min(F.transform(hosts, lambda h: origin.to_hosts[h])),
    )

    def score_candidate(host: Column) -> Column:
        weighted_ms = F.zip_with(
            "origins",
            "nearest",
            lambda o, min_ms: o.requests * F.least(min_ms, o.to_hosts[host]),
        )
        total_ms = F.aggregate(weighted_ms, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(
            rounded_latency(total_ms / F.col("requests")).alias("latency_ms"),
            host.alias("host"),
        )

    candidates = F.array_except(F.sequence(F.lit(0), F.lit(len(host_names) - 1)), hosts)
    best_candidate = F.when(
        F.size("steps") == step, F.array_min(F.transform(candidates, score_candidate))
    )
    gain_ms = rounded_latency(
        F.get("steps", step - 1).latency_ms - F.col("best.latency_ms")
    )
    should_add = gain_ms > min_gain_ms if step else F.lit(True)
    return (
        evaluate_once(services, nearest=min_latencies)
        .transform(evaluate_once, best=best_candidate)
        .withColumn(
            "steps",
            F.when(should_add, F.array_append("steps", F.col("best"))).otherwise(
                F.col("steps")
            ),
        )
    )
