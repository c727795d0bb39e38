"""A/B test of a random placement plan against the recommended plan across the full service catalog."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.experiments.plan_tests import (
    plan_latency_ttest,
    compute_service_latencies,
)
from fleetplace.experiments.report import build_experiment_report
from fleetplace.functions.hashing import DEFAULT_SEED
from fleetplace.functions.numeric import all_not_null, total, weighted_mean
from fleetplace.operators.features import mean_demand, outbound_latency
from fleetplace.operators.skew import NO_SALTING
from fleetplace.plans.rules import (
    CONTROL,
    TREATMENT,
    baseline_plan,
    explode_plan,
    recommend_plan,
    with_random_fallback,
)
from fleetplace.plans.scoring import enrich_plan, plan_metrics
from fleetplace.runtime import materialize, materialize_all
from fleetplace.schemas import PLACEMENT_PLANS
from fleetplace.sources.csv_files import export_plans
from fleetplace.sources.replacement import replacing
from fleetplace.sources.report_files import read_saved_report, write_report


@dataclass(frozen=True)
class Experiment:
    """Shared inputs for building and scoring both experiment arms."""

    services: DataFrame
    demand: DataFrame
    outbound: DataFrame
    regions: DataFrame

    @classmethod
    def over(
        cls,
        services: DataFrame,
        traffic: DataFrame,
        latency: DataFrame,
        regions: DataFrame,
    ) -> "Experiment":
        """Create an experiment, materializing the demand and latency aggregates once for reuse."""
        return cls(
            services,
            *materialize_all(mean_demand(traffic), outbound_latency(latency)),
            regions,
        )

    def plans(self, seed: int = DEFAULT_SEED) -> DataFrame:
        """Build the control and treatment plans, each with one row per service and region."""
        control = explode_plan(baseline_plan(self.services, self.regions, seed=seed))
        treatment = recommend_plan(
            self.services, self.demand, self.outbound, self.regions, seed=seed
        )
        return control.unionByName(treatment.select(*PLACEMENT_PLANS.names))

    def metrics(self, plans: DataFrame) -> DataFrame:
        """Compute the six plan metrics for each arm."""
        return plan_metrics(
            plans, self.services, self.demand, self.outbound, self.regions
        )

    def report(self, plans: DataFrame, treatment: str = TREATMENT) -> DataFrame:
        """Score both arms and run a t-test on their per-service latencies."""
        test_results = plan_latency_ttest(
            compute_service_latencies(plans, self.demand, self.outbound), CONTROL
        )
        return build_experiment_report(
            self.metrics(plans), test_results, treatment=treatment
        )

    def run(self, output_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
        """Write both plans as CSV, score the saved plans, write the report as JSON, and return the saved report."""
        return self._publish(self.plans(seed), TREATMENT, output_dir)[1]

    def run_against(
        self, plan: DataFrame, name: str, output_dir: str, seed: int = DEFAULT_SEED
    ) -> DataFrame:
        """Like ``run``, but with a custom treatment plan. Services missing from it fall back to random regions.

        Returns one row per service with its regions, latency and cost in both arms, plus the fleet-wide
        improvements and significance test result.
        """
        control = baseline_plan(self.services, self.regions, seed=seed)
        treatment = with_random_fallback(
            plan, self.services, self.regions, seed
        ).withColumn("strategy", F.lit(name))
        saved_plans, report = self._publish(
            explode_plan(control).unionByName(explode_plan(treatment)), name, output_dir
        )
        fleet_summary = report.select(
            F.struct("improvements.*", "statistical_significance.*")
        )

        def demand_weight(arm: str) -> Column:
            return F.when(
                (F.col("strategy") == arm)
                & all_not_null("avg_latency")
                & (requests > 0),
                requests,
            )

        requests = F.col("avg_requests")
        arms = (CONTROL, name)
        region_aggs = (
            F.sort_array(
                F.collect_list(F.when(F.col("strategy") == arm, F.col("region")))
            )
            for arm in arms
        )
        enriched_plans = enrich_plan(
            saved_plans,
            self.services,
            self.demand,
            self.outbound,
            self.regions,
            NO_SALTING,
        )
        return (
            treatment.select("service_id", "is_fallback")
            .join(enriched_plans, "service_id", "left")
            .groupBy("service_id", "is_fallback")
            .agg(
                *(
                    region_agg.alias(f"{arm}_regions")
                    for arm, region_agg in zip(arms, region_aggs, strict=True)
                ),
                *(
                    weighted_mean("avg_latency", demand_weight(arm)).alias(
                        f"{arm}_latency_ms"
                    )
                    for arm in arms
                ),
                *(
                    total("cost", where=F.col("strategy") == arm).alias(f"{arm}_cost")
                    for arm in arms
                ),
            )
            .withColumn("verdict", fleet_summary.scalar())
            .select("*", "verdict.*")
            .drop("verdict")
        )

    def _publish(
        self, plans: DataFrame, treatment: str, output_dir: str
    ) -> tuple[DataFrame, DataFrame]:
        """Publish the plans and report atomically so they always match, and return both as saved."""
        with replacing(plans.sparkSession, output_dir) as staging_dir:
            saved_plans = materialize(export_plans(plans, staging_dir))
            write_report(self.report(saved_plans, treatment), staging_dir)
        return saved_plans, read_saved_report(plans.sparkSession, output_dir)
