"""Project demand from the service catalog: base rate * time-of-week multiplier * region factor."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.calendar import (
    DEFAULT_PROFILE,
    HOURS_PER_DAY,
    DemandProfile,
    add_hours,
    day_of,
    is_weekend,
    timestamp_ntz_literal,
)
from fleetplace.functions.numeric import is_finite, null_to_zero, all_not_null
from fleetplace.operators.regions import cross_join_regions
from fleetplace.operators.traffic import hourly_requests
from fleetplace.runtime import broadcast_if_small, spread

DEFAULT_HORIZON_DAYS = 90


def with_calendar_features(
    rows: DataFrame,
    timestamp_col: str = "timestamp",
    profile: DemandProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Add ``hour``, ``daypart``, ``is_weekend`` and ``multiplier`` columns, overwriting any existing ``hour``."""
    return rows.drop("hour").withColumns(
        {
            "hour": F.hour(timestamp_col).cast("long"),
            "daypart": profile.daypart(timestamp_col),
            "is_weekend": is_weekend(timestamp_col),
            "multiplier": profile.multiplier(timestamp_col),
        }
    )


def in_every_hour(rows: DataFrame, start: date | datetime, days: int) -> DataFrame:
    """Explode each row into one row per hour of the horizon, with ``timestamp`` set to the start of the hour."""
    if days < 1:
        raise ValueError("A projection covers at least one day.")
    hourly = rows.withColumn(
        "hours_ahead", F.explode(F.sequence(F.lit(0), F.lit(days * HOURS_PER_DAY - 1)))
    )
    return hourly.withColumn(
        "timestamp", add_hours(timestamp_ntz_literal(start), "hours_ahead")
    ).drop("hours_ahead")


def project_demand(
    services: DataFrame,
    regions: DataFrame,
    start: date | datetime,
    days: int = DEFAULT_HORIZON_DAYS,
    profile: DemandProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Project requests per service, region and hour, using the traffic table's schema."""
    rates = spread(_declared_rates(services), "service_id")
    return (
        cross_join_regions(
            rates,
            _filter_finite_demand_factors(regions).select("region", "demand_factor"),
        )
        .transform(in_every_hour, start, days)
        .select(
            "service_id",
            "region",
            F.hour("timestamp").cast("long").alias("hour"),
            _expected_requests(profile.multiplier()).cast("long").alias("requests"),
            "timestamp",
        )
    )


def projected_region_cost(
    services: DataFrame,
    regions: DataFrame,
    start: date,
    days: int = DEFAULT_HORIZON_DAYS,
    profile: DemandProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Return the daily totals of ``project_demand`` per region, with peak-hour requests and cost.

    The full projection is never materialized. Within a region, demand depends only on the service's rate and
    the hour's multiplier (at most six distinct values), so only those combinations are computed.
    """
    regions = _filter_finite_demand_factors(regions)
    rate_counts = (
        _declared_rates(services)
        .groupBy("traffic_volume_rps")
        .agg(F.count("*").alias("num_services"))
    )
    requests = _expected_requests(F.col("multiplier")).cast("long") * F.col(
        "num_services"
    )
    requests_by_multiplier = (
        cross_join_regions(rate_counts, regions.select("region", "demand_factor"))
        .withColumn("multiplier", F.explode(F.lit(profile.levels())))
        .groupBy("region", "multiplier")
        .agg(F.sum(requests).alias("requests"))
    )
    return (
        in_every_hour(regions, start, days)
        .withColumn("multiplier", profile.multiplier())
        .join(requests_by_multiplier, ["region", "multiplier"], "left")
        .groupBy("region", day_of().alias("day"), "cost_per_request")
        .agg(
            F.sum(null_to_zero("requests")).alias("total_requests"),
            F.max(null_to_zero("requests")).alias("peak_hour_requests"),
        )
        .withColumn("cost", F.col("total_requests") * F.col("cost_per_request"))
        .drop("cost_per_request")
    )


def demand_projection_error(
    traffic: DataFrame,
    services: DataFrame,
    regions: DataFrame,
    profile: DemandProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Compute the error between projected and actual hourly traffic, by region and time of week."""
    projected = _expected_requests(profile.multiplier("hour_start"))
    return (
        hourly_requests(traffic)
        .join(broadcast_if_small(_filter_finite_demand_factors(regions)), "region")
        .join(_declared_rates(services), "service_id")
        .groupBy(
            "region",
            profile.daypart("hour_start").alias("daypart"),
            is_weekend("hour_start").alias("is_weekend"),
        )
        .agg(
            F.count("*").alias("num_cells"),
            F.sum("requests").alias("actual_requests"),
            F.sum(projected).alias("projected_requests"),
            F.avg(F.abs(F.col("requests") - projected)).alias("mean_abs_error"),
        )
    )


def _declared_rates(services: DataFrame) -> DataFrame:
    return services.filter(all_not_null("traffic_volume_rps")).select(
        "service_id", "traffic_volume_rps"
    )


def _filter_finite_demand_factors(regions: DataFrame) -> DataFrame:
    return regions.filter(is_finite("demand_factor"))


def _expected_requests(multiplier: Column) -> Column:
    return F.col("traffic_volume_rps") * multiplier * F.col("demand_factor")
