"""Jobs that build and score placement plans for the fleet in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from fleetplace.functions.hashing import DEFAULT_SEED
from fleetplace.operators.features import (
    mean_demand,
    outbound_latency,
    traffic_features,
)
from fleetplace.operators.placements import current_deployments
from fleetplace.operators.regions import filter_priced_regions
from fleetplace.plans import (
    capacity,
    compliance,
    cost_bound,
    near_users,
    needs,
    optimizer,
    regrets,
    rollout,
    routing,
    rules,
    scoring,
)
from fleetplace.runtime import materialize, resolve_output_folder
from fleetplace.schemas import DEPLOYMENT_KEY
from fleetplace.sources.csv_files import export_plans
from fleetplace.sources.tables import Fleet


def outbound_latency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the regions by mean outbound latency and flag those that critical services should use."""
    return rules.outbound_latency_ranking(
        outbound_latency(Fleet(spark, data_dir).latency)
    )


def lowest_latency_regions(
    spark: SparkSession, data_dir: str, k: int = rules.CRITICAL_REGIONS
) -> DataFrame:
    """Return the ``k`` regions with the lowest mean outbound latency."""
    return rules.lowest_latency_regions(
        outbound_latency(Fleet(spark, data_dir).latency), k
    )


def top_regions_per_service(
    spark: SparkSession, data_dir: str, k: int = rules.OTHER_REGIONS
) -> DataFrame:
    """Return each service's top ``k`` regions by mean request volume."""
    return rules.top_regions_per_service(mean_demand(Fleet(spark, data_dir).traffic), k)


def baseline_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a control plan with two to four random regions per service, and export one row per deployment."""
    fleet = Fleet(spark, data_dir)
    plan = rules.baseline_plan(fleet.services, fleet.regions, seed=seed)
    export_plans(rules.explode_plan(plan), resolve_output_folder(spark, output_dir))
    return plan


def recommend_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend regions by lowest latency for critical services, and by highest traffic for the rest."""
    return rules.recommend_plan(*_load_planning_inputs(Fleet(spark, data_dir)))


def enrich_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add expected traffic, latency and cost to every row of the proposed plans."""
    fleet = Fleet(spark, data_dir)
    plans = fleet.plans.select("strategy", *DEPLOYMENT_KEY)
    demand = traffic_features(fleet.traffic).select(
        *DEPLOYMENT_KEY, "avg_requests", "std_requests", "max_requests"
    )
    return scoring.enrich_plan(
        plans, fleet.services, demand, outbound_latency(fleet.latency), fleet.regions
    )


def plan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every proposed plan on served traffic, latency, cost and redundancy."""
    fleet = Fleet(spark, data_dir)
    return scoring.plan_metrics(fleet.plans, *_load_planning_inputs(fleet))


def plan_improvements(
    spark: SparkSession, data_dir: str, control: str = scoring.INCUMBENT
) -> DataFrame:
    """Compute each proposed plan's percentage reduction in latency and cost relative to the ``control`` plan."""
    return scoring.plan_improvements(plan_metrics(spark, data_dir), control)


def region_count_sweep(
    spark: SparkSession, data_dir: str, max_regions: int = 5
) -> DataFrame:
    """Score the recommended plan for each number of regions per service, from 1 to ``max_regions``."""
    return scoring.region_count_sweep(
        *_load_planning_inputs(Fleet(spark, data_dir)), max_regions
    )


def plan_migration_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the deployments to add, keep and remove when migrating to each proposed plan."""
    fleet = Fleet(spark, data_dir)
    return rollout.migration_steps(fleet.plans, fleet.placement)


def region_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the services and requests that a single-region outage would leave without a host, per plan."""
    fleet = Fleet(spark, data_dir)
    return rollout.region_outage_impact(fleet.plans, fleet.services, fleet.traffic)


def rerouted_plan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each plan with all of a service's traffic routed to its nearest host region."""
    fleet = Fleet(spark, data_dir)
    return routing.rerouted_plan_metrics(
        fleet.plans, _build_routes(fleet), fleet.regions
    )


def region_failover_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failover targets and added latency for a failed region's traffic, per plan."""
    fleet = Fleet(spark, data_dir)
    return routing.region_failover_load(fleet.plans, _build_routes(fleet))


def cost_aware_plan(
    spark: SparkSession, data_dir: str, budget_ms: float = routing.DEFAULT_BUDGET_MS
) -> DataFrame:
    """Place each service in the cheapest regions that keep user latency within ``budget_ms``."""
    fleet = Fleet(spark, data_dir)
    return near_users.build_cost_aware_plan(
        fleet.services, _build_routes(fleet), fleet.regions, budget_ms
    )


def cost_latency_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's Pareto-optimal regions by cost and user latency."""
    fleet = Fleet(spark, data_dir)
    return near_users.cost_latency_frontier(_build_routes(fleet), fleet.regions)


def greedy_placement(
    spark: SparkSession, data_dir: str, min_gain_ms: float = 5.0, max_steps: int = 4
) -> DataFrame:
    """Greedily add regions to each service while user latency improves by more than ``min_gain_ms``."""
    fleet = Fleet(spark, data_dir)
    return near_users.greedy_placement(
        _build_routes(fleet), fleet.regions, min_gain_ms, max_steps
    )


def capacity_assignment(
    spark: SparkSession, data_dir: str, headroom: float = 1.25
) -> DataFrame:
    """Assign each service to one region near its users, subject to a per-region limit on service count."""
    fleet = Fleet(spark, data_dir)
    return capacity.capacity_assignment(_build_routes(fleet), fleet.regions, headroom)


def optimize_fleet_placement(
    spark: SparkSession,
    data_dir: str,
    critical_budget_ms: float = needs.DEFAULT_POLICY.critical_budget_ms,
    other_budget_ms: float = needs.DEFAULT_POLICY.other_budget_ms,
    headroom: float = 1.25,
) -> DataFrame:
    """Optimize placement cost under latency budgets by criticality and capacity limits derived from current usage."""
    fleet = Fleet(spark, data_dir)
    deployments = materialize(current_deployments(fleet.placement))
    required = needs.needs_from_usage(
        fleet.services, deployments, needs.Policy(critical_budget_ms, other_budget_ms)
    )
    limits = needs.limits_from_usage(
        required, deployments, filter_priced_regions(fleet.regions), headroom
    )
    return optimizer.optimize_placement(
        required, limits, _build_routes(fleet), fleet.regions
    )


def optimize_for_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimize placement cost under each service's declared requirements and the capacity pool limits."""
    fleet = Fleet(spark, data_dir)
    return optimizer.optimize_placement(
        *_load_constraints(fleet), _build_routes(fleet), fleet.regions
    )


def placement_cost_bound(
    spark: SparkSession, data_dir: str, tolerance: float = cost_bound.DEFAULT_TOLERANCE
) -> DataFrame:
    """Bound the optimized placement's optimality gap and compute shadow prices for each region's CPU and memory."""
    fleet = Fleet(spark, data_dir)
    return cost_bound.optimality_gap(
        *_load_constraints(fleet), _build_routes(fleet), fleet.regions, tolerance
    )


def placement_regrets(
    spark: SparkSession, data_dir: str, tolerance: float = cost_bound.DEFAULT_TOLERANCE
) -> DataFrame:
    """Report the services that contribute to the optimality gap, and the best placement for each."""
    fleet = Fleet(spark, data_dir)
    routes = routing.Routes(materialize(mean_demand(fleet.traffic)), fleet.latency)
    return regrets.optimizer_regrets(
        *_load_constraints(fleet), routes, fleet.regions, tolerance
    )


def plan_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each proposed plan's violations of latency budgets, redundancy requirements and capacity limits."""
    fleet = Fleet(spark, data_dir)
    return compliance.find_plan_violations(
        fleet.plans, *_load_constraints(fleet), _build_routes(fleet)
    )


def _load_constraints(fleet: Fleet) -> tuple[DataFrame, DataFrame]:
    return needs.declared_needs(
        fleet.services, fleet.requirements
    ), needs.declared_limits(fleet.pools)


def _load_planning_inputs(
    fleet: Fleet,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        fleet.services,
        mean_demand(fleet.traffic),
        outbound_latency(fleet.latency),
        fleet.regions,
    )


def _build_routes(fleet: Fleet) -> routing.Routes:
    return routing.Routes(mean_demand(fleet.traffic), fleet.latency)
