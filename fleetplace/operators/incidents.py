"""Correlate error incidents with regional congestion to distinguish service failures from network issues."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.calendar import (
    HOURS_PER_DAY,
    add_hours,
    day_of,
    timestamp_ntz_literal,
)
from fleetplace.functions.numeric import all_not_null
from fleetplace.operators.network import join_probes_to_bands
from fleetplace.operators.spans import consecutive_spans, overlap_join
from fleetplace.schemas import DEPLOYMENT_KEY, LINK_KEY

DEFAULT_ERROR_RATE_THRESHOLD = 0.05


def congestion_episodes(latency: DataFrame, bands: DataFrame) -> DataFrame:
    """Return spans of consecutive epoch hours in which most probes to or from a region exceeded their latency band."""
    epoch_hour = (F.unix_date(day_of()) * HOURS_PER_DAY + F.hour("timestamp")).alias(
        "hour"
    )
    congested_hours = (
        join_probes_to_bands(latency, bands)
        .withColumn("region", F.explode(F.array(*LINK_KEY)))
        .groupBy("region", epoch_hour)
        .agg(
            (
                2 * F.count_if(F.col("latency_ms") > F.col("max_ms")) > F.count("*")
            ).alias("is_congested")
        )
        .filter("is_congested")
    )
    return consecutive_spans(congested_hours, ["region"], F.col("hour"))


def error_incidents(
    placement: DataFrame, threshold: float = DEFAULT_ERROR_RATE_THRESHOLD
) -> DataFrame:
    """Return each deployment's spans of whole days with an error rate in ``(threshold, 1]``, in epoch hours."""
    rate = F.col("error_rate")
    breaches = placement.filter(
        all_not_null(*DEPLOYMENT_KEY, "timestamp") & (rate > threshold) & (rate <= 1)
    )
    day_spans = consecutive_spans(breaches, DEPLOYMENT_KEY, F.unix_date(day_of()))
    return day_spans.withColumns(
        {bound: F.col(bound) * HOURS_PER_DAY for bound in ("start", "end")}
    )


def incidents_during_congestion(incidents: DataFrame, episodes: DataFrame) -> DataFrame:
    """Left join each incident to all overlapping congestion episodes in the same region."""

    def to_timestamp(epoch_hours: Column | str) -> Column:
        return add_hours(timestamp_ntz_literal(date(1970, 1, 1)), epoch_hours)

    return overlap_join(incidents, episodes, ["region"], HOURS_PER_DAY).select(
        *DEPLOYMENT_KEY,
        day_of(to_timestamp("start")).alias("first_day"),
        day_of(to_timestamp(F.col("end") - 1)).alias("last_day"),
        to_timestamp("other_start").alias("episode_start"),
        to_timestamp("other_end").alias("episode_end"),
        F.col("shared").alias("overlap_hours"),
    )
