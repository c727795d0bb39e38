"""Build and format reports for two-arm experiments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.numeric import nan_to_null
from fleetplace.plans.rules import CONTROL, TREATMENT
from fleetplace.plans.scoring import reduction_percentages
from fleetplace.schemas import PLAN_METRICS, SIGNIFICANCE

# Metrics in the comparison table, in display order.
COMPARED_METRICS = [
    "avg_latency_ms",
    "total_cost",
    "total_placement_pairs",
    "redundancy_score",
    "critical_services_latency_ms",
]
# Short column name for each metric in the single-row summary.
_SHORT_NAMES = {
    "total_placement_pairs": "pairs",
    "total_requests": "requests",
    "avg_latency_ms": "latency_ms",
    "total_cost": "cost",
    "redundancy_score": "redundancy",
    "critical_services_latency_ms": "critical_latency_ms",
}
_ARMS = ("control", "treatment")


def build_experiment_report(
    metrics: DataFrame,
    test_results: DataFrame,
    control: str = CONTROL,
    treatment: str = TREATMENT,
) -> DataFrame:
    """Build a single-row report with four structs: control metrics, treatment metrics, improvements and significance.

    ``metrics`` and ``test_results`` have one row per ``strategy``. A missing arm is treated as an empty plan.
    """
    significance = (
        test_results.filter(F.col("strategy") == treatment)
        .select(F.struct(*SIGNIFICANCE.names))
        .scalar()
    )
    default_significance = F.struct(F.lit(None), F.lit(None), F.lit(False)).cast(
        SIGNIFICANCE
    )
    arms = metrics.agg(
        _arm_metrics(control).alias("control_metrics"),
        _arm_metrics(treatment).alias("treatment_metrics"),
    )
    return arms.select(
        "*",
        F.struct(
            *reduction_percentages(F.col("control_metrics"), F.col("treatment_metrics"))
        ).alias("improvements"),
        F.coalesce(significance, default_significance).alias(
            "statistical_significance"
        ),
    )


def summarize_report(report: DataFrame) -> DataFrame:
    """Flatten a report into a single row with short column names."""
    metric_cols = [
        F.col(f"{arm}_metrics.{metric}").alias(f"{arm}_{short_name}")
        for arm in _ARMS
        for metric, short_name in _SHORT_NAMES.items()
    ]
    return report.select(*metric_cols, "improvements.*", "statistical_significance.*")


def comparison_table(reports: DataFrame) -> DataFrame:
    """Unpivot to five metric rows per ``report_id``, with control and treatment values rounded half to even."""

    def build_metric_row(order: int, metric: str) -> Column:
        values = (
            F.bround(
                nan_to_null(F.col(f"{arm}_metrics.{metric}").cast("double")), 2
            ).alias(f"{arm}_value")
            for arm in _ARMS
        )
        return F.struct(
            F.lit(metric).alias("metric"), F.lit(order).alias("metric_order"), *values
        )

    metric_rows = F.array(
        *(
            build_metric_row(order, metric)
            for order, metric in enumerate(COMPARED_METRICS, start=1)
        )
    )
    return reports.select("report_id", F.inline(metric_rows))


def _arm_metrics(strategy: str) -> Column:
    """Return an aggregate expression that collects one plan's metrics into a struct."""
    defaults = dict.fromkeys(PLAN_METRICS.names, 0) | {
        "strategy": strategy,
        "redundancy_score": None,
    }
    return F.struct(
        *(
            F.coalesce(
                F.max(F.when(F.col("strategy") == strategy, F.col(name))),
                F.lit(default),
            ).alias(name)
            for name, default in defaults.items()
        )
    )
