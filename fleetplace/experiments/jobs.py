"""Jobs that compare plans, periods and saved experiments for the fleet in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from fleetplace.experiments import (
    bootstrap,
    plan_tests,
    report,
    sequential,
    shifts,
    significance,
)
from fleetplace.experiments.ab_test import Experiment
from fleetplace.functions.calendar import DEFAULT_PROFILE
from fleetplace.functions.hashing import DEFAULT_SEED
from fleetplace.functions.student import DEFAULT_ALPHA
from fleetplace.operators.features import mean_demand, outbound_latency
from fleetplace.operators.network import is_valid_probe
from fleetplace.plans.scoring import INCUMBENT
from fleetplace.runtime import resolve_output_folder
from fleetplace.schemas import LINK_KEY
from fleetplace.sources.report_files import parse_archive
from fleetplace.sources.tables import Fleet


def placement_ab_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare a random placement with the recommended one, and save both plans and the report."""
    saved_report = _build_experiment(Fleet(spark, data_dir)).run(
        resolve_output_folder(spark, output_dir), seed
    )
    return report.summarize_report(saved_report)


def experiment_arm_metrics(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute metrics for the random and recommended placements without writing any output."""
    experiment = _build_experiment(Fleet(spark, data_dir))
    return experiment.metrics(experiment.plans(seed)).orderBy("strategy")


def plan_latency_ttest(
    spark: SparkSession, data_dir: str, control: str = INCUMBENT
) -> DataFrame:
    """Run a two-sample t-test on service latencies for each proposed plan against the incumbent."""
    return plan_tests.plan_latency_ttest(
        _compute_service_latencies(Fleet(spark, data_dir)), control
    )


def paired_plan_test(
    spark: SparkSession, data_dir: str, control: str = INCUMBENT
) -> DataFrame:
    """Run a paired t-test of each plan against the incumbent, separately for critical and non-critical services."""
    fleet = Fleet(spark, data_dir)
    return plan_tests.paired_plan_test(
        plan_tests.compute_service_gains(_compute_service_latencies(fleet), control),
        fleet.services,
    )


def sequential_plan_test(
    spark: SparkSession,
    data_dir: str,
    control: str = INCUMBENT,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Run an anytime-valid sequential test on each plan's daily latency gain."""
    fleet = Fleet(spark, data_dir)
    gains = sequential.compute_daily_gains(
        fleet.plans, fleet.traffic, fleet.latency, control
    )
    return sequential.sequential_test(gains, ["strategy"], "gain_ms", alpha)


def bootstrap_plan_intervals(
    spark: SparkSession, data_dir: str, control: str = INCUMBENT
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each plan's mean latency gain, without assuming normality."""
    return bootstrap.bootstrap_mean_gain(
        plan_tests.compute_service_gains(
            _compute_service_latencies(Fleet(spark, data_dir)), control
        )
    )


def latency_shift_tests(
    spark: SparkSession, data_dir: str, false_discovery_rate: float = DEFAULT_ALPHA
) -> DataFrame:
    """Detect deployments whose latency shifted in the last week, controlling the false discovery rate."""
    return shifts.latency_shift_tests(
        Fleet(spark, data_dir).placement, false_discovery_rate=false_discovery_rate
    )


def link_congestion_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each link's latency during peak and shoulder hours differs from its latency at night."""
    probes = (
        Fleet(spark, data_dir)
        .latency.filter(is_valid_probe())
        .withColumn("daypart", DEFAULT_PROFILE.daypart())
    )
    return significance.two_sample_ttest(
        probes, "daypart", "latency_ms", control="night", by=LINK_KEY
    )


def ttest_from_summary(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = significance.ASSUMED_SAMPLE_SIZE,
    spread: float = significance.ASSUMED_SPREAD,
) -> DataFrame:
    """Run a t-test on each saved experiment's mean latencies, assuming a sample size and coefficient of variation."""
    return significance.retest_reports(
        parse_archive(Fleet(spark, data_dir).reports), sample_size, spread
    )


def comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each readable saved report into five metric rows with control and treatment side by side."""
    return report.comparison_table(
        parse_archive(Fleet(spark, data_dir).reports).filter("is_readable")
    )


def _build_experiment(fleet: Fleet) -> Experiment:
    return Experiment.over(fleet.services, fleet.traffic, fleet.latency, fleet.regions)


def _compute_service_latencies(fleet: Fleet) -> DataFrame:
    return plan_tests.compute_service_latencies(
        fleet.plans, mean_demand(fleet.traffic), outbound_latency(fleet.latency)
    )
