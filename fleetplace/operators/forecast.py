"""Forecast each region's hourly traffic from its own history.

The model uses separate daily profiles for weekdays and weekends, scaled by a damped linear trend. Both
components are based on medians, making the forecast robust to spikes and counter resets in the history.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.calendar import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    add_hours,
    day_of,
    hour_start,
    is_weekend,
)
from fleetplace.functions.numeric import null_to_zero, all_not_null
from fleetplace.operators.demand import in_every_hour
from fleetplace.runtime import materialize

REGION_HOUR = ["region", "hour_start"]
_SLOT = ["region", "is_weekend", "hour"]


def hourly_region_requests(traffic: DataFrame, regions: DataFrame) -> DataFrame:
    """Sum ``requests`` per region and clock hour, keeping only regions present in ``regions``."""
    return (
        traffic.filter(all_not_null("region", "requests", "timestamp"))
        .groupBy("region", hour_start().alias("hour_start"))
        .agg(F.sum("requests").alias("requests"))
        .join(regions, "region", "semi")
    )


def forecast_requests(
    history: DataFrame,
    regions: DataFrame,
    start: date,
    days: int = DAYS_PER_WEEK,
    trend_damping: float = 0.5,
) -> DataFrame:
    """Forecast requests for every region and hour of the horizon from the hourly totals in ``history``.

    ``trend_damping`` is the fraction of the historical trend to extrapolate.
    """
    filled_history = _with_slot(_fill_missing_hours(history))
    profile = filled_history.groupBy(*_SLOT).agg(F.median("requests").alias("typical"))
    trend = (
        filled_history.join(profile.filter(F.col("typical") > 0), _SLOT)
        .groupBy("region", "day_number")
        .agg(F.median(F.col("requests") / F.col("typical")).alias("level"))
        .groupBy("region")
        .agg(
            F.regr_slope("level", "day_number").alias("slope"),
            F.avg("day_number").alias("middle_day"),
        )
    )
    growth = null_to_zero(
        trend_damping * F.col("slope") * (F.col("day_number") - F.col("middle_day"))
    )
    horizon = in_every_hour(regions.select("region"), start, days).withColumnRenamed(
        "timestamp", "hour_start"
    )
    return (
        _with_slot(horizon)
        .join(profile, _SLOT, "left")
        .join(trend, "region", "left")
        .select(
            *REGION_HOUR,
            F.greatest(F.col("typical") * (1 + growth), F.lit(0.0)).alias(
                "forecast_requests"
            ),
        )
    )


def forecast_ahead(
    traffic: DataFrame, regions: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Forecast hourly requests and their cost, starting the day after the last recorded day."""
    hourly, regions, last_day = _prepare_forecast_inputs(traffic, regions)
    return (
        forecast_requests(hourly, regions, last_day + timedelta(days=1), days)
        .join(regions.select("region", "cost_per_request"), "region")
        .withColumn(
            "forecast_cost", F.col("forecast_requests") * F.col("cost_per_request")
        )
        .drop("cost_per_request")
    )


def backtest_last_week(traffic: DataFrame, regions: DataFrame) -> DataFrame:
    """Hold out the last recorded week and return its forecast alongside actual and previous-week requests."""
    hourly, regions, last_day = _prepare_forecast_inputs(traffic, regions)
    start = last_day - timedelta(days=DAYS_PER_WEEK - 1)
    previous_week = hourly.withColumn(
        "hour_start", add_hours("hour_start", F.lit(DAYS_PER_WEEK * HOURS_PER_DAY))
    )
    return (
        forecast_requests(hourly.filter(day_of("hour_start") < start), regions, start)
        .join(hourly.withColumnRenamed("requests", "actual"), REGION_HOUR, "left")
        .join(
            previous_week.withColumnRenamed("requests", "week_before"),
            REGION_HOUR,
            "left",
        )
        .select(
            *REGION_HOUR,
            null_to_zero("actual").alias("actual_requests"),
            null_to_zero("week_before").alias("week_before_requests"),
            "forecast_requests",
        )
    )


def _prepare_forecast_inputs(
    traffic: DataFrame, regions: DataFrame
) -> tuple[DataFrame, DataFrame, date]:
    """Return the hourly totals, the regions to forecast (empty if there is no traffic) and the last recorded day."""
    hourly = materialize(hourly_region_requests(traffic, regions))
    last_day = hourly.agg(day_of(F.max("hour_start"))).first()[0]
    return (
        (hourly, regions, last_day)
        if last_day
        else (hourly, regions.limit(0), date.today())
    )


def _fill_missing_hours(history: DataFrame) -> DataFrame:
    """Zero-fill missing hours on days with data. Days with no records are treated as missing, not as zero traffic."""
    return (
        history.select("region", day_of("hour_start").alias("day"))
        .distinct()
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))))
        .select("region", add_hours("day", "hour").alias("hour_start"))
        .join(history, REGION_HOUR, "left")
        .fillna(0, "requests")
    )


def _with_slot(hourly: DataFrame) -> DataFrame:
    return hourly.withColumns(
        {
            "is_weekend": is_weekend("hour_start"),
            "hour": F.hour("hour_start"),
            "day_number": F.unix_date(day_of("hour_start")),
        }
    )
