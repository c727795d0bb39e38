"""Reporting and analytics jobs over the tables in ``data_dir``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetplace.operators import (
    change_points,
    demand,
    demand_factors,
    features,
    forecast,
    incidents,
    network,
    placements,
    quality,
    reports,
    traffic,
)
from fleetplace.sources.tables import Fleet


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, duplicate, invalid and unmatched records in the four base tables."""
    fleet = Fleet(spark, data_dir)
    return quality.audit(
        fleet.services, fleet.traffic, fleet.latency, fleet.placement, fleet.regions
    )


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fleet in one row: services, regions, requests and mean latency."""
    fleet = Fleet(spark, data_dir)
    return reports.fleet_summary(fleet.services, fleet.traffic, fleet.latency)


def top_services(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the services with the highest declared traffic."""
    return reports.top_services(Fleet(spark, data_dir).services, k)


def critical_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all latency-critical services in descending order of traffic."""
    return reports.critical_services(Fleet(spark, data_dir).services)


def memory_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count services by memory size."""
    return reports.memory_distribution(Fleet(spark, data_dir).services)


def class_distribution(
    spark: SparkSession, data_dir: str, column: str = "latency_critical"
) -> DataFrame:
    """Count services per value of a catalog column, most frequent first."""
    return reports.class_distribution(Fleet(spark, data_dir).services, column)


def traffic_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total traffic, mean traffic and service count per region."""
    return reports.traffic_by_region(Fleet(spark, data_dir).traffic)


def peak_hours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the hours of the day with the most traffic."""
    return reports.peak_hours(Fleet(spark, data_dir).traffic, k)


def placement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many regions have hosted each service, with its mean latency and error rate."""
    fleet = Fleet(spark, data_dir)
    return reports.placement_summary(fleet.services, fleet.placement)


def pair_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the measured latency of every directed region pair."""
    return reports.pair_latency_summary(Fleet(spark, data_dir).latency)


def high_latency_pairs(
    spark: SparkSession, data_dir: str, threshold_ms: float = 100.0
) -> DataFrame:
    """List the directed region pairs whose mean latency is above a threshold."""
    return reports.high_latency_pairs(Fleet(spark, data_dir).latency, threshold_ms)


def latency_pivot(
    spark: SparkSession, data_dir: str, destinations: Sequence[str] | None = None
) -> DataFrame:
    """Pivot mean latency into a matrix of source and destination regions.

    By default every probed destination gets a column. Pass ``destinations`` for a stable schema and one less scan.
    """
    return reports.latency_pivot(Fleet(spark, data_dir).latency, destinations)


def region_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean, range and variability of latency per source region."""
    return reports.region_latency_stats(Fleet(spark, data_dir).latency)


def traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, variability and peak of traffic per service and region."""
    return features.traffic_features(Fleet(spark, data_dir).traffic)


def pair_latency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean latency and jitter of each directed region pair."""
    return features.pair_latency_features(Fleet(spark, data_dir).latency)


def outbound_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean latency of all probes sent from each region."""
    return features.outbound_latency(Fleet(spark, data_dir).latency)


def regions_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct regions each service has run in, including services missing from the catalog."""
    return features.regions_per_service(Fleet(spark, data_dir).placement)


def complete_pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the one-way latency bands to all directed region pairs."""
    fleet = Fleet(spark, data_dir)
    return network.complete_pair_matrix(fleet.bands, fleet.regions)


def probe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which expected links are unprobed and which have a mean latency outside their band."""
    fleet = Fleet(spark, data_dir)
    return network.probe_coverage(fleet.latency, fleet.bands, fleet.regions)


def latency_band_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the probes outside the expected latency band per link and day."""
    fleet = Fleet(spark, data_dir)
    return network.latency_band_breaches(fleet.latency, fleet.bands)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency of every link."""
    return network.approx_latency_percentiles(Fleet(spark, data_dir).latency)


def relay_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-latency route per region pair and day, allowing multi-hop routes."""
    return network.relay_latency(Fleet(spark, data_dir).latency)


def link_change_points(
    spark: SparkSession, data_dir: str, penalty: float = change_points.DEFAULT_PENALTY
) -> DataFrame:
    """Segment each link's latency history at its change points and report the size of each level shift."""
    return change_points.link_change_points(Fleet(spark, data_dir).latency, penalty)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the time of day, the weekend flag and the demand multiplier to every traffic record."""
    return demand.with_calendar_features(Fleet(spark, data_dir).traffic)


def project_demand(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    days: int = demand.DEFAULT_HORIZON_DAYS,
) -> DataFrame:
    """Project hourly demand per service and region, starting today by default."""
    fleet = Fleet(spark, data_dir)
    return demand.project_demand(
        fleet.services, fleet.regions, start or date.today(), days
    )


def projected_region_cost(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    days: int = demand.DEFAULT_HORIZON_DAYS,
) -> DataFrame:
    """Project daily demand, peak-hour requests and cost per region from the full catalog, starting today by default."""
    fleet = Fleet(spark, data_dir)
    return demand.projected_region_cost(
        fleet.services, fleet.regions, start or date.today(), days
    )


def demand_projection_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the demand projection against recorded traffic, by region and time of week."""
    fleet = Fleet(spark, data_dir)
    return demand.demand_projection_error(fleet.traffic, fleet.services, fleet.regions)


def fit_demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the demand model's region and time-of-week factors from recorded traffic."""
    fleet = Fleet(spark, data_dir)
    return demand_factors.fit_demand_factors(fleet.traffic, fleet.regions)


def forecast_region_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each region's hourly traffic forecast against actuals for the last recorded week."""
    fleet = Fleet(spark, data_dir)
    return forecast.backtest_last_week(fleet.traffic, fleet.regions)


def forecast_traffic_ahead(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Forecast each region's hourly traffic and cost, starting the day after the last recorded day."""
    fleet = Fleet(spark, data_dir)
    return forecast.forecast_ahead(fleet.traffic, fleet.regions, days)


def rolling_service_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's daily traffic, rolling seven-day total and weekly growth."""
    return traffic.rolling_service_traffic(Fleet(spark, data_dir).traffic)


def traffic_anomalies(
    spark: SparkSession, data_dir: str, min_peers: int = 8, max_deviations: float = 6.0
) -> DataFrame:
    """Flag the hours in which a deployment's traffic was an outlier for that time of day."""
    return traffic.traffic_anomalies(
        Fleet(spark, data_dir).traffic, min_peers, max_deviations
    )


def approx_active_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many services had traffic in each region, per day and per trailing week."""
    return traffic.approx_active_services(Fleet(spark, data_dir).traffic)


def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the cost of all recorded traffic by week, region and provider, with subtotals."""
    fleet = Fleet(spark, data_dir)
    return traffic.cost_rollup(fleet.traffic, fleet.regions)


def daily_resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report instance, CPU and memory usage per region and day."""
    fleet = Fleet(spark, data_dir)
    return placements.daily_resource_usage(fleet.placement, fleet.services)


def placement_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily placement records into contiguous date ranges per service and region."""
    return placements.placement_stints(Fleet(spark, data_dir).placement)


def daily_placement_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the services added, retained and removed per region and day."""
    return placements.daily_placement_churn(Fleet(spark, data_dir).placement)


def placement_move_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in latency when services moved between regions."""
    return placements.move_effects(Fleet(spark, data_dir).placement)


def traffic_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much traffic originated in a region that hosted its service at the time."""
    fleet = Fleet(spark, data_dir)
    return placements.traffic_locality(fleet.traffic, fleet.placement)


def instance_rightsizing(
    spark: SparkSession, data_dir: str, requests_per_core: float = 2000.0
) -> DataFrame:
    """Find the deployments that are over- or under-provisioned for their peak hours."""
    fleet = Fleet(spark, data_dir)
    return placements.instance_rightsizing(
        fleet.placement, fleet.traffic, fleet.services, requests_per_core
    )


def service_reliability(
    spark: SparkSession, data_dir: str, objective: float = 0.99
) -> DataFrame:
    """Report each service's availability and latency, weighted by its traffic."""
    fleet = Fleet(spark, data_dir)
    return placements.service_reliability(fleet.placement, fleet.traffic, objective)


def incidents_during_congestion(
    spark: SparkSession,
    data_dir: str,
    tolerated_rate: float = incidents.DEFAULT_ERROR_RATE_THRESHOLD,
) -> DataFrame:
    """Match each deployment's error incidents to overlapping network congestion episodes in its region."""
    fleet = Fleet(spark, data_dir)
    episodes = incidents.congestion_episodes(fleet.latency, fleet.bands)
    return incidents.incidents_during_congestion(
        incidents.error_incidents(fleet.placement, tolerated_rate), episodes
    )
