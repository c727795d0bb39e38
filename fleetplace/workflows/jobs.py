"""Multi-step jobs that read tables from ``data_dir`` and write results to ``output_dir``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetplace.experiments.ab_test import Experiment
from fleetplace.ml.advice import MODEL_STRATEGY, candidates_to_plan
from fleetplace.ml.fleet_models import FleetModels
from fleetplace.operators.features import mean_demand
from fleetplace.operators.placements import current_deployments
from fleetplace.plans import jobs as planners
from fleetplace.plans.comparison import compare_plans
from fleetplace.plans.routing import Routes
from fleetplace.plans.rules import baseline_plan, explode_plan
from fleetplace.runtime import resolve_output_folder, run_concurrently
from fleetplace.sources.tables import Fleet, load_tables, write_tables
from fleetplace.workflows.dashboard import build_dashboard_tables
from fleetplace.workflows.exploration import build_exploration_reports
from fleetplace.workflows.stages import StagedRun


def explore_fleet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, preview: int = 0
) -> DataFrame:
    """Write the seven exploration reports, print ``preview`` rows of each, and return the fleet summary."""
    reports = build_exploration_reports(load_tables(spark, data_dir))
    summary = write_tables(spark, reports, resolve_output_folder(spark, output_dir))[
        "fleet_summary"
    ]
    for name, report in reports.items():
        if preview and name != "fleet_summary":
            print(name)
            report.show(preview, truncate=60)
    return summary


def refresh_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard tables and return the ``panels`` table."""
    fleet = Fleet(spark, data_dir)
    tables = build_dashboard_tables(fleet.services, fleet.latency, fleet.reports)
    return write_tables(spark, tables, resolve_output_folder(spark, output_dir))[
        "panels"
    ]


def run_all_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a CSV delivery, train both models and compare plans, resuming after the last completed stage."""
    return StagedRun(spark, data_dir, resolve_output_folder(spark, output_dir)).run()


def model_plan_ab_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """A/B test the saved latency model's plan against a random baseline, and save both plans and the report."""
    fleet = Fleet(spark, data_dir)
    plan = candidates_to_plan(FleetModels(fleet, models_dir).plan_candidates())
    experiment = Experiment.over(
        fleet.services, fleet.traffic, fleet.latency, fleet.regions
    )
    return experiment.run_against(
        plan, MODEL_STRATEGY, resolve_output_folder(spark, output_dir)
    )


def compare_planners(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Score each planner's plan, from the random baseline to the optimizer, against the current placement."""
    fleet = Fleet(spark, data_dir)
    plan_builders = {
        "random": lambda: explode_plan(baseline_plan(fleet.services, fleet.regions)),
        "recommended": partial(planners.recommend_plan, spark, data_dir),
        "cost_aware": partial(planners.cost_aware_plan, spark, data_dir),
        "greedy": partial(planners.greedy_placement, spark, data_dir),
        "capacity": partial(planners.capacity_assignment, spark, data_dir),
        "optimized": partial(planners.optimize_fleet_placement, spark, data_dir),
    }
    if models_dir or not fleet.placement.isEmpty():
        plan_builders[MODEL_STRATEGY] = lambda: candidates_to_plan(
            FleetModels(fleet, models_dir).plan_candidates()
        )
    plans = dict(
        zip(
            plan_builders, run_concurrently(spark, *plan_builders.values()), strict=True
        )
    )
    routes = Routes(mean_demand(fleet.traffic), fleet.latency)
    return compare_plans(
        plans,
        current_deployments(fleet.placement),
        fleet.services,
        routes,
        fleet.regions,
    )
