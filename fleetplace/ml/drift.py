"""Measure feature and label drift for the latency model, using the first week as the baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.calendar import week_start
from fleetplace.functions.numeric import all_not_null, has_variation, weighted_mean
from fleetplace.ml.datasets import (
    LATENCY_FEATURES,
    LATENCY_LABEL,
    LatencyFeatures,
    feature_matrix,
)
from fleetplace.operators.ordering import running_sums, with_sort_key
from fleetplace.runtime import broadcast_if_small, materialize, releases_scratch

DEFAULT_DRIFT_THRESHOLD = 0.1
WEEK = "week_start"


def latency_model_drift(
    placement: DataFrame,
    services: DataFrame,
    traffic: DataFrame,
    latency: DataFrame,
    threshold: float = DEFAULT_DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute ``distribution_drift`` per variable and week after the first. Traffic and probes are aggregated weekly."""
    placement, traffic, latency = (
        df.filter(all_not_null("timestamp")).withColumn(WEEK, week_start())
        for df in (placement, traffic, latency)
    )
    records = LatencyFeatures.of(services, traffic, latency, by=[WEEK]).attach(
        placement
    )
    valid_df = feature_matrix(records, [WEEK], LATENCY_FEATURES, LATENCY_LABEL)
    drift = distribution_drift(valid_df, WEEK, [LATENCY_LABEL, *LATENCY_FEATURES])
    return drift.withColumn("is_drifted", F.col("drift_score") > threshold)


@releases_scratch
def distribution_drift(
    rows: DataFrame, period: str, variables: Sequence[str]
) -> DataFrame:
    """Compute the earth mover's ``distance`` between the first period and each later one, per ``variable``.

    This is the exact area between the two empirical CDFs. ``drift_score`` divides it by the baseline standard
    deviation, or leaves it unscaled if the baseline is constant. Values must be finite. They are aggregated to counts
    before sorting, and the CDFs use blockwise running sums, so no variable is processed by a single task.
    """
    keys = [period, "variable"]
    numeric_df = rows.select(
        period, *(F.col(name).cast("double") for name in variables)
    )
    counts = materialize(
        numeric_df.unpivot(period, None, "variable", "value")
        .groupBy(*keys, "value")
        .count()
    )
    is_baseline = F.col(period) == F.lit(counts.agg(F.min(period)).first()[0])
    baseline = counts.filter(is_baseline).drop(period)
    comparison = counts.filter(~is_baseline)

    def summary_aggs(count_alias: str, mean_alias: str) -> list[Column]:
        return [
            F.sum("count").alias(count_alias),
            weighted_mean("value", "count").alias(mean_alias),
        ]

    baseline_stats = baseline.groupBy("variable").agg(
        *summary_aggs("baseline_rows", "baseline_mean")
    )
    stats = (
        comparison.groupBy(*keys)
        .agg(*summary_aggs("num_rows", "mean_value"))
        .join(baseline_stats, "variable")
    )
    stats = broadcast_if_small(stats)
    replicated = baseline.withColumnRenamed("count", "baseline_count").join(
        stats.select(*keys), "variable"
    )
    merged = comparison.unionByName(replicated, allowMissingColumns=True).fillna(
        0, ["count", "baseline_count"]
    )
    cdf_steps = merged.groupBy(*keys, "value").agg(
        *(F.sum(name).alias(name) for name in ("count", "baseline_count"))
    )
    ordered = materialize(with_sort_key(cdf_steps, *keys, "value"))
    cumulative = running_sums(
        ordered,
        {"reached": F.col("count"), "baseline_reached": F.col("baseline_count")},
        keys,
    )

    def cdf_gap(cum_count: Column, cum_base: Column) -> Column:
        return F.abs(cum_count / F.col("num_rows") - cum_base / F.col("baseline_rows"))

    # Summation by parts avoids needing the adjacent row: each value is weighted by how much it reduces the CDF gap.
    cum_count = F.col("reached")
    cum_base = F.col("baseline_reached")
    centred = F.col("value") - F.col("baseline_mean")
    reduction = cdf_gap(
        cum_count - F.col("count"), cum_base - F.col("baseline_count")
    ) - cdf_gap(cum_count, cum_base)
    distance = F.greatest(F.sum(centred * reduction), F.lit(0.0))
    baseline_varies = has_variation(F.when(F.col("baseline_count") > 0, F.col("value")))
    baseline_std = F.when(
        baseline_varies, F.sqrt(weighted_mean(centred**2, "baseline_count"))
    ).otherwise(1.0)
    return (
        cumulative.join(stats, keys)
        .groupBy(*keys, "num_rows", "mean_value", "baseline_mean")
        .agg(
            distance.alias("distance"),
            F.try_divide(distance, baseline_std).alias("drift_score"),
        )
    )
