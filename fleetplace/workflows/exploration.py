"""Exploratory analysis of a fleet: seven reports and an overall summary."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fleetplace.operators import reports


def build_exploration_reports(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build sorted reports from the four base tables, keyed by name, with ``fleet_summary`` last."""
    services = tables["services"]
    traffic = tables["traffic_patterns"]
    latency = tables["regional_latency"]
    return {
        "top_services": reports.top_services(services),
        "pair_latency_summary": reports.pair_latency_summary(latency),
        "traffic_by_region": reports.traffic_by_region(traffic),
        "placement_summary": reports.placement_summary(
            services, tables["service_placement"]
        ),
        "peak_hours": reports.peak_hours(traffic),
        "high_latency_pairs": reports.high_latency_pairs(latency),
        "critical_services": reports.critical_services(services),
        "fleet_summary": reports.fleet_summary(services, traffic, latency),
    }
