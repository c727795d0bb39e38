"""Validate plans against service requirements and regional resource limits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.numeric import (
    as_column,
    null_to_zero,
    rounded_latency,
    weighted_mean,
)
from fleetplace.plans.needs import RESOURCES
from fleetplace.plans.rollout import deduplicate_plans
from fleetplace.plans.routing import Routes
from fleetplace.runtime import materialize, union_all

# Round CPU core totals before comparing, so floating-point summation order cannot turn equality into a violation.
_USE_DECIMALS = 6


def find_plan_violations(
    plans: DataFrame, requirements: DataFrame, limits: DataFrame, routes: Routes
) -> DataFrame:
    """Return one row per plan violation, with the ``rule``, the ``actual`` value and the allowed ``bound``.

    A service violates ``redundancy`` if it has too few hosts, including when a plan omits it, and ``latency`` if it
    exceeds its budget with all demand routed to the nearest host. A region violates ``cpu`` or ``memory`` if usage
    exceeds its limit; missing limits count as zero. A value equal to its bound is not a violation, and services
    missing from ``requirements`` are ignored.
    """
    deployments = materialize(deduplicate_plans(plans))
    strategies = deployments.agg(F.collect_set("strategy")).scalar()
    host_counts = deployments.groupBy("strategy", "service_id").count()
    expected = requirements.withColumn("strategies", strategies).withColumn(
        "strategy", F.explode("strategies")
    )
    latencies = (
        routes.under(deployments)
        .groupBy("strategy", "service_id")
        .agg(
            rounded_latency(weighted_mean("nearest.latency_ms", "avg_requests")).alias(
                "latency_ms"
            )
        )
        .join(requirements, "service_id")
    )
    resource_totals = {
        name: F.sum(F.col("own_instances") * F.col(name)) for name in RESOURCES
    }
    sums = (
        F.round(expr, _USE_DECIMALS).alias(f"used_{name}")
        for name, expr in resource_totals.items()
    )
    usage = (
        deployments.join(requirements, "service_id")
        .groupBy("strategy", "region")
        .agg(*sums)
        .join(limits, "region", "left")
    )

    coverage = expected.join(host_counts, ["strategy", "service_id"], "left")
    lower_bound_check = _to_violation_rows(
        coverage, "redundancy", null_to_zero("count"), "min_hosts"
    )
    upper_bound_checks = [
        _to_violation_rows(latencies, "latency", "latency_ms", "budget_ms"),
        _to_violation_rows(usage, "cpu", "used_cpu_cores", null_to_zero("cpu_cores")),
        _to_violation_rows(
            usage, "memory", "used_memory_mb", null_to_zero("memory_mb")
        ),
    ]
    return lower_bound_check.filter("actual < bound").unionByName(
        union_all(upper_bound_checks).filter("actual > bound")
    )


def _to_violation_rows(
    df: DataFrame, rule: str, actual: Column | str, bound: Column | str
) -> DataFrame:
    key_cols = (
        name if name in df.columns else F.lit(None).alias(name)
        for name in ("service_id", "region")
    )
    value_cols = (
        as_column(value).cast("double").alias(name)
        for name, value in (("actual", actual), ("bound", bound))
    )
    return df.select("strategy", F.lit(rule).alias("rule"), *key_cols, *value_cols)
