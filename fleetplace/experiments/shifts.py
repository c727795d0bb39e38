"""Detect recent shifts in deployment latency while controlling the false discovery rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplace.experiments.significance import ttest_from_summary
from fleetplace.functions.calendar import DAYS_PER_WEEK, day_of
from fleetplace.functions.numeric import is_finite, all_not_null
from fleetplace.functions.student import DEFAULT_ALPHA, SampleStats, sample_variance
from fleetplace.operators.ordering import running_minima, running_sums, with_sort_key
from fleetplace.runtime import materialize
from fleetplace.schemas import DEPLOYMENT_KEY


def latency_shift_tests(
    placement: DataFrame,
    recent_days: int = DAYS_PER_WEEK,
    false_discovery_rate: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Test each deployment's latency over the last ``recent_days`` against all earlier days.

    A deployment needs at least two readings per period and nonzero pooled variance. The expected proportion of
    false positives among rows flagged ``is_shifted`` is at most ``false_discovery_rate``.
    """
    readings = placement.filter(
        all_not_null(*DEPLOYMENT_KEY, "timestamp") & is_finite("avg_latency_ms")
    )
    last_day = readings.agg(day_of(F.max("timestamp"))).scalar()
    periods = {
        "earlier": F.when(~F.col("is_recent"), F.col("avg_latency_ms")),
        "recent": F.when(F.col("is_recent"), F.col("avg_latency_ms")),
    }
    aggregations = {"n": F.count, "mean": F.avg, "variance": sample_variance}
    summary_stats = (
        readings.withColumn("is_recent", F.date_diff(last_day, day_of()) < recent_days)
        .groupBy(*DEPLOYMENT_KEY)
        .agg(
            *(
                aggregate(reading).alias(f"{stat}_{period}")
                for stat, aggregate in aggregations.items()
                for period, reading in periods.items()
            )
        )
    )
    earlier, recent = (
        SampleStats(*(F.col(f"{stat}_{period}") for stat in aggregations))
        for period in periods
    )
    test_results = (
        ttest_from_summary(summary_stats, recent, earlier)
        .filter(all_not_null("p_value"))
        .select(
            *DEPLOYMENT_KEY,
            "n_earlier",
            "n_recent",
            "mean_earlier",
            "mean_recent",
            "t_statistic",
            "p_value",
        )
    )
    return with_q_values(test_results, DEPLOYMENT_KEY).withColumn(
        "is_shifted", F.col("q_value") < false_discovery_rate
    )


def with_q_values(test_results: DataFrame, keys: list[str]) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value``. Rows must have a ``p_value`` and be unique on ``keys``.

    The procedure ranks all tests and takes a running minimum in descending p-value order. Both steps are
    distributed across tasks.
    """
    ordered = materialize(with_sort_key(test_results, F.desc("p_value"), *keys))
    num_tests = ordered.count()
    rank = num_tests + 1 - F.col("from_largest")
    return (
        running_sums(ordered, {"from_largest": F.lit(1)})
        .transform(running_minima, {"q_value": F.col("p_value") * num_tests / rank})
        .select(*test_results.columns, "q_value")
    )
