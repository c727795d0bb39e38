"""Compare placement plans by expected per-service latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetplace.experiments.significance import paired_ttest, two_sample_ttest
from fleetplace.functions.numeric import (
    is_true,
    all_not_null,
    rounded_latency,
    weighted_mean,
)
from fleetplace.functions.student import DEFAULT_ALPHA
from fleetplace.plans.rollout import deduplicate_plans
from fleetplace.plans.scoring import INCUMBENT
from fleetplace.runtime import broadcast_if_small
from fleetplace.schemas import DEPLOYMENT_KEY


def compute_service_latencies(
    plans: DataFrame, demand: DataFrame, outbound: DataFrame
) -> DataFrame:
    """Compute ``latency_ms`` per plan and service as the demand-weighted mean outbound latency of its regions.

    The result is null if none of the service's assigned regions has both latency data and positive demand.
    """
    demand_with_latency = demand.filter(F.col("avg_requests") > 0).join(
        broadcast_if_small(outbound), "region"
    )
    mean_latency = weighted_mean("avg_outbound_latency", "avg_requests")
    return (
        deduplicate_plans(plans)
        .join(demand_with_latency, DEPLOYMENT_KEY, "left")
        .groupBy("strategy", "service_id")
        .agg(rounded_latency(mean_latency).alias("latency_ms"))
    )


def compute_service_gains(latencies: DataFrame, control: str = INCUMBENT) -> DataFrame:
    """Compute ``gain_ms``, the latency reduction versus the control, per treatment plan and service."""
    is_control = F.col("strategy") == control
    control_latency = F.max(F.when(is_control, F.col("latency_ms"))).over(
        Window.partitionBy("service_id")
    )
    return (
        latencies.filter(all_not_null("latency_ms"))
        .withColumn("gain_ms", rounded_latency(control_latency - F.col("latency_ms")))
        .filter(~is_control & all_not_null("gain_ms"))
        .select("strategy", "service_id", "gain_ms")
    )


def plan_latency_ttest(
    latencies: DataFrame, control: str = INCUMBENT, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Run a t-test of each plan against the control, treating their service latencies as independent samples."""
    return two_sample_ttest(latencies, "strategy", "latency_ms", control, alpha=alpha)


def paired_plan_test(gains: DataFrame, services: DataFrame) -> DataFrame:
    """Run a paired t-test on each plan's per-service gains, separately for critical and non-critical services."""
    flagged = gains.join(
        services.select("service_id", "latency_critical"), "service_id", "left"
    )
    return paired_ttest(
        flagged.withColumn("is_critical", is_true("latency_critical")),
        ["strategy", "is_critical"],
    )
