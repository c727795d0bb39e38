"""Score placement plans on served traffic, latency, cost and redundancy.

Multiple plans share one DataFrame of ``service_id``, ``region`` and ``strategy`` and are scored in one pass.
Only traffic originating in a plan's own regions counts as served; ``routing`` also scores rerouted traffic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.numeric import (
    is_true,
    null_to_zero,
    all_not_null,
    smoothed_ratio,
    total,
)
from fleetplace.operators.skew import NO_SALTING, Salting
from fleetplace.plans.rules import recommend_plan
from fleetplace.runtime import broadcast_if_small, materialize, materialize_all
from fleetplace.schemas import DEPLOYMENT_KEY

# The current plan, used as the default control when comparing proposed plans.
INCUMBENT = "incumbent"


def enrich_plan(
    plans: DataFrame,
    services: DataFrame,
    demand: DataFrame,
    outbound: DataFrame,
    regions: DataFrame,
    salting: Salting | None = None,
) -> DataFrame:
    """Add expected traffic, criticality, the region's ``avg_latency`` and the ``cost`` to every plan row.

    All metric columns of ``demand`` are added, with missing values set to 0. Latency and cost stay null for regions
    with no measurements or price. If ``salting`` is omitted, skewed service keys are detected from the plans.
    """
    salting = salting or Salting.for_records(plans)
    metric_cols = [name for name in demand.columns if name not in DEPLOYMENT_KEY]
    return (
        salting.join(plans, demand, DEPLOYMENT_KEY)
        .transform(
            salting.join,
            services.select("service_id", "latency_critical"),
            ["service_id"],
        )
        .join(broadcast_if_small(outbound), "region", "left")
        .join(
            broadcast_if_small(regions.select("region", "cost_per_request")),
            "region",
            "left",
        )
        .select(
            *plans.columns,
            *(null_to_zero(name).alias(name) for name in metric_cols),
            "latency_critical",
            F.col("avg_outbound_latency").alias("avg_latency"),
            (null_to_zero("avg_requests") * F.col("cost_per_request")).alias("cost"),
        )
    )


def plan_metrics(
    plans: DataFrame,
    services: DataFrame,
    demand: DataFrame,
    outbound: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Compute the six plan metrics for each ``strategy``. Duplicate plan rows count once per occurrence."""
    # Aggregate duplicates before joining, so that each join key appears at most once per plan.
    deployment_counts = plans.groupBy("strategy", *DEPLOYMENT_KEY).agg(
        F.count("*").alias("copies")
    )
    requests = F.col("copies") * F.col("avg_requests")
    per_service = (
        enrich_plan(deployment_counts, services, demand, outbound, regions, NO_SALTING)
        .groupBy("strategy", "service_id", "latency_critical")
        .agg(
            F.sum("copies").alias("pairs"),
            F.count("*").alias("num_regions"),
            F.sum(requests).alias("requests"),
            F.sum(requests * F.col("avg_latency")).alias("waited_ms"),
            F.sum(F.col("copies") * F.col("cost")).alias("cost"),
        )
    )
    return per_service.groupBy("strategy").agg(
        F.sum("pairs").alias("total_placement_pairs"),
        total("requests").alias("total_requests"),
        _request_weighted_latency().alias("avg_latency_ms"),
        total("cost").alias("total_cost"),
        F.avg("num_regions").alias("redundancy_score"),
        _request_weighted_latency(where=F.col("latency_critical")).alias(
            "critical_services_latency_ms"
        ),
    )


def join_with_control(
    summary: DataFrame, control: str, arm_col: str = "strategy", by: Sequence[str] = ()
) -> DataFrame:
    """Join each treatment row to its group's control row. ``summary`` must have one row per arm and group.

    Each output row holds a non-control row in the ``treatment`` struct and the matching control row in the
    ``control`` struct, which is null if the group has no control.
    """
    summary = materialize(summary)
    row_struct = F.struct(*summary.columns)
    controls = summary.filter(F.col(arm_col) == control).select(
        *by, row_struct.alias("control")
    )
    treatments = summary.filter(F.col(arm_col) != control).select(
        *by, arm_col, row_struct.alias("treatment")
    )
    return (
        treatments.join(controls, list(by), "left")
        if by
        else treatments.withColumn("control", controls.scalar())
    )


def reduction_percentages(control: Column, treatment: Column) -> list[Column]:
    """Return the percentage reductions in latency and cost from the ``control`` metrics struct to ``treatment``."""

    def delta(metric: str) -> Column:
        return control[metric] - treatment[metric]

    critical_col = "critical_services_latency_ms"
    return [
        (100 * F.try_divide(delta("avg_latency_ms"), control["avg_latency_ms"])).alias(
            "latency_reduction_pct"
        ),
        (100 * F.try_divide(delta("total_cost"), control["total_cost"])).alias(
            "cost_reduction_pct"
        ),
        # Use a smoothed ratio because a plan without critical services has a critical latency of 0.
        (100 * smoothed_ratio(delta(critical_col), control[critical_col])).alias(
            "critical_latency_reduction_pct"
        ),
    ]


def plan_improvements(metrics: DataFrame, control: str = INCUMBENT) -> DataFrame:
    """Return each other plan's latency and cost reductions relative to the control, or no rows if it is missing."""
    pairs = join_with_control(metrics, control).filter(all_not_null("control"))
    return pairs.select(
        "strategy", *reduction_percentages(F.col("control"), F.col("treatment"))
    )


def region_count_sweep(
    services: DataFrame,
    demand: DataFrame,
    outbound: DataFrame,
    regions: DataFrame,
    max_regions: int = 5,
) -> DataFrame:
    """Score the recommended plan with ``k`` regions per service, for each ``k`` from 1 to ``max_regions``.

    The plan for ``k`` is the first ``k`` slots of the ``max_regions`` plan, so only that plan is built and scored.
    """
    demand, outbound = materialize_all(demand, outbound)
    full_plan = recommend_plan(
        services, demand, outbound, k_critical=max_regions, k_other=max_regions
    )
    per_slot = (
        enrich_plan(
            full_plan.select(*DEPLOYMENT_KEY, "slot"),
            services,
            demand,
            outbound,
            regions,
            NO_SALTING,
        )
        .groupBy("slot", is_true("latency_critical").alias("is_critical"))
        .agg(
            F.count("*").alias("pairs"),
            F.sum("avg_requests").alias("requests"),
            F.sum(F.col("avg_requests") * F.col("avg_latency")).alias("waited_ms"),
            F.sum("cost").alias("cost"),
        )
    )
    return (
        per_slot.withColumn("k", F.explode(F.sequence("slot", F.lit(max_regions))))
        .groupBy("k", "is_critical")
        .agg(
            F.sum("pairs").alias("total_placement_pairs"),
            total("requests").alias("total_requests"),
            _request_weighted_latency().alias("avg_latency_ms"),
            total("cost").alias("total_cost"),
        )
    )


def _request_weighted_latency(where: Column | None = None) -> Column:
    """Aggregate the request-weighted mean latency. Requests with null latency count only in the denominator."""
    return smoothed_ratio(total("waited_ms", where), total("requests", where))
