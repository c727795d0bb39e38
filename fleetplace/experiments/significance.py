"""Student's t-tests on raw observations and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions import student
from fleetplace.functions.numeric import is_finite, null_to_zero
from fleetplace.functions.student import DEFAULT_ALPHA, SampleStats
from fleetplace.plans.scoring import join_with_control

TEST_COLUMNS = ["t_statistic", "df", "p_value", "is_significant"]

# Defaults for experiments that saved only their means: sample size per arm and coefficient of variation (std / mean).
ASSUMED_SAMPLE_SIZE = 1000
ASSUMED_SPREAD = 0.15


def ttest_from_summary(
    rows: DataFrame,
    first: SampleStats,
    second: SampleStats,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Add a two-sided, pooled-variance t-test of ``first - second`` to each row of summary statistics."""
    return (
        rows.withColumns(
            {
                "t_statistic": student.pooled_t_statistic(first, second),
                "df": student.pooled_degrees_of_freedom(first, second),
            }
        )
        .transform(_with_p_value, F.col("df"))
        .withColumn("is_significant", student.is_significant(F.col("p_value"), alpha))
    )


def two_sample_ttest(
    rows: DataFrame,
    arm_col: str,
    value_col: str,
    control: str,
    by: Sequence[str] = (),
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Run a two-sample t-test of the control against every other arm within each ``by`` group.

    Null values are ignored. If an arm has fewer than two observations or both arms have zero variance, the
    t-statistic, degrees of freedom and p-value are null.
    """
    arm_stats = rows.groupBy(*by, arm_col).agg(
        F.count(value_col).alias("size"),
        F.avg(value_col).alias("mean"),
        student.sample_variance(value_col).alias("variance"),
    )
    control_stats, treatment_stats = (
        SampleStats(
            null_to_zero(f"{arm}.size"), F.col(f"{arm}.mean"), F.col(f"{arm}.variance")
        )
        for arm in ("control", "treatment")
    )
    return (
        ttest_from_summary(
            join_with_control(arm_stats, control, arm_col, by),
            control_stats,
            treatment_stats,
            alpha,
        )
        .withColumn("df", F.when(F.col("t_statistic").isNotNull(), F.col("df")))
        .select(
            *by,
            arm_col,
            control_stats.size.alias("n_control"),
            treatment_stats.size.alias("n_treatment"),
            control_stats.mean.alias("mean_control"),
            treatment_stats.mean.alias("mean_treatment"),
            *TEST_COLUMNS,
        )
    )


def paired_ttest(gains: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count improved and regressed services per group, and test whether the mean ``gain_ms`` differs from zero."""
    gain = F.col("gain_ms")
    return (
        gains.groupBy(*by)
        .agg(
            F.count(gain).alias("num_services"),
            F.count_if(gain > 0).alias("num_better"),
            F.count_if(gain < 0).alias("num_worse"),
            F.avg(gain).alias("mean_gain_ms"),
            student.one_sample_t_statistic(
                SampleStats(F.count(gain), F.avg(gain), student.sample_variance(gain))
            ).alias("t_statistic"),
        )
        .transform(_with_p_value, F.col("num_services") - 1)
    )


def retest_reports(
    reports: DataFrame,
    sample_size: int = ASSUMED_SAMPLE_SIZE,
    relative_stddev: float = ASSUMED_SPREAD,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Run a t-test on each saved report's mean latencies, assuming a sample size and coefficient of variation."""
    means = reports.select(
        "report_id",
        F.col("control_metrics.avg_latency_ms").alias("mean_control"),
        F.col("treatment_metrics.avg_latency_ms").alias("mean_treatment"),
    ).filter(is_finite("mean_control") & is_finite("mean_treatment"))
    control_stats, treatment_stats = (
        SampleStats(
            F.lit(sample_size),
            F.col(mean_col),
            F.pow(relative_stddev * F.col(mean_col), 2),
        )
        for mean_col in ("mean_control", "mean_treatment")
    )
    return ttest_from_summary(means, control_stats, treatment_stats, alpha)


def _with_p_value(rows: DataFrame, freedom: Column) -> DataFrame:
    with_raw_p_value = rows.withColumn(
        "p_value", student.two_sided_p_value(F.col("t_statistic"), freedom)
    )
    return with_raw_p_value.withColumn(
        "p_value", student.flush_to_zero(F.col("p_value"))
    )
