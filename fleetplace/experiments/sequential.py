"""Sequential testing of a plan's daily latency gain, valid under continuous monitoring and optional stopping.

Repeating a t-test as data arrives inflates the false positive rate well above alpha. This test uses a scale-invariant
likelihood ratio mixed over effect sizes (Lai, "On confidence sequences"; Wang and Ramdas, "Anytime-valid t-tests").
If daily gains are independent and normal with mean 0, the probability that it ever reaches 1 / alpha is at most alpha.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetplace.functions.calendar import day_of
from fleetplace.functions.numeric import all_not_null, rounded_latency, weighted_mean
from fleetplace.functions.student import DEFAULT_ALPHA
from fleetplace.operators.features import mean_demand, outbound_latency
from fleetplace.plans.rollout import deduplicate_plans
from fleetplace.plans.scoring import INCUMBENT
from fleetplace.runtime import broadcast_if_small
from fleetplace.schemas import DEPLOYMENT_KEY

_MIN_P_VALUE = 1e-300


def compute_daily_gains(
    plans: DataFrame, traffic: DataFrame, latency: DataFrame, control: str = INCUMBENT
) -> DataFrame:
    """Compute each treatment plan's mean latency reduction in ms versus the control, from each ``day``'s data."""
    traffic, latency = (
        df.filter(all_not_null("timestamp")).withColumn("day", day_of())
        for df in (traffic, latency)
    )
    outbound = broadcast_if_small(outbound_latency(latency, by=["day"]))
    demand_with_latency = (
        mean_demand(traffic, by=["day"])
        .filter(F.col("avg_requests") > 0)
        .join(outbound, ["region", "day"])
    )
    is_control = F.col("strategy") == control
    control_latency = F.max(F.when(is_control, F.col("latency_ms"))).over(
        Window.partitionBy("service_id", "day")
    )
    return (
        deduplicate_plans(plans)
        .join(demand_with_latency, DEPLOYMENT_KEY)
        .repartition("service_id", "day")
        .groupBy("strategy", "service_id", "day")
        .agg(weighted_mean("avg_outbound_latency", "avg_requests").alias("latency_ms"))
        .withColumn("gain_ms", control_latency - F.col("latency_ms"))
        .filter(~is_control & all_not_null("gain_ms"))
        .groupBy("strategy", "day")
        .agg(
            F.count("*").alias("num_services"),
            rounded_latency(F.avg("gain_ms")).alias("gain_ms"),
        )
    )


def sequential_test(
    daily_df: DataFrame, by: Sequence[str], value_col: str, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Add a running ``num_days`` and a ``p_value`` for the null hypothesis of zero mean, per group and ``day``.

    P-values are non-increasing over time, and appending later days never changes earlier rows.
    """
    window = (
        Window.partitionBy(*by)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    count = F.col("num_days")
    total = F.sum(value_col).over(window)
    sum_sq = F.sum(F.col(value_col) ** 2).over(window)
    raw_p_value = F.when(
        sum_sq != 0,
        F.sqrt(count + 1) * (1 - total**2 / ((count + 1) * sum_sq)) ** (count / 2),
    )
    running_min = F.least(F.min("p_value").over(window), F.lit(1.0))
    return (
        daily_df.withColumn("num_days", F.count("*").over(window))
        .withColumn("p_value", raw_p_value)
        .withColumn(
            "p_value", F.when(running_min < _MIN_P_VALUE, 0.0).otherwise(running_min)
        )
        .withColumn("is_significant", F.col("p_value") < alpha)
    )
