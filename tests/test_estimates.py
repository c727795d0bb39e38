"""Tests that approximate and fitted results stay within their documented error bounds."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetplace.definitions import expand
from fleetplace.functions.calendar import DemandProfile
from fleetplace.operators import demand, jobs
from fleetplace.operators.demand_factors import fit_demand_factors
from fleetplace.operators.forecast import backtest_last_week, forecast_ahead
from fleetplace.operators.network import relay_latency
from fleetplace.operators.traffic import approx_active_services
from fleetplace.sources.tables import Fleet
from tests.support import assert_rows_equal, at, sql_rows, table


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, fleet_dir):
    query = """
        SELECT region1, region2, list(latency_ms ORDER BY latency_ms) FROM regional_latency
        WHERE region1 || region2 IS NOT NULL AND isfinite(latency_ms) AND latency_ms >= 0 GROUP BY ALL
    """
    latencies = {(a, b): values for a, b, values in sql_rows(fleet_dir, query)}
    actual = jobs.approx_latency_percentiles(spark, fleet_dir).collect()

    assert {row[:2]: row.samples for row in actual} == {
        link: len(values) for link, values in latencies.items()
    }
    for row in actual:
        values, n = latencies[row[:2]], row.samples
        for q, estimate in zip((0.5, 0.95, 0.99), row[3:], strict=True):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n + 1), n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_active_services_is_close_to_exact_counts(spark, fleet_dir):
    query = """
        SELECT region, timestamp::DATE, list(service_id) FROM traffic_patterns
        WHERE service_id IS NOT NULL AND region IS NOT NULL AND timestamp IS NOT NULL AND requests > 0 GROUP BY ALL
    """
    active = {
        (region, day): services for region, day, services in sql_rows(fleet_dir, query)
    }
    actual = jobs.approx_active_services(spark, fleet_dir).collect()

    assert {row[:2]: row.samples for row in actual} == {
        key: len(services) for key, services in active.items()
    }
    for row in actual:
        weekly_active = {
            service
            for lag in range(7)
            for service in active.get((row.region, row.day - timedelta(lag)), [])
        }
        assert row[3:] == pytest.approx(
            (len(set(active[row[:2]])), len(weekly_active)), rel=0.04
        )


def test_approx_active_services_at_high_cardinality(spark):
    traffic_df = spark.range(400_000).selectExpr(
        "id % 300000 AS service_id",
        "'r' AS region",
        "1 AS requests",
        "timestamp_ntz'2025-03-03' + make_dt_interval(int(id / 200000)) AS timestamp",
    )
    second_day = approx_active_services(traffic_df).orderBy(F.desc("day")).first()
    assert second_day[3:] == pytest.approx((200_000, 300_000), rel=0.04)


def test_demand_factors_match_iterative_proportional_fitting(spark, fleet_dir):
    query = expand("WITH\n-- include operators/calendar_cte\n") + """
        SELECT service_id, region, if(is_weekend, 'weekend_', 'weekday_') || daypart, count(*), sum(requests)::DOUBLE
        FROM traffic_patterns JOIN cloud_regions USING (region)
        JOIN calendar ON calendar.hour = hour(timestamp) AND is_weekend = (isodow(timestamp) >= 6)
        WHERE service_id IS NOT NULL AND requests > 0 GROUP BY ALL
    """
    *keys, samples, requests = map(
        np.array, zip(*sql_rows(fleet_dir, query), strict=True)
    )
    names, codes = zip(
        *(np.unique(key, return_inverse=True) for key in keys), strict=True
    )
    factors = [np.ones(len(labels)) for labels in names]
    for _ in range(3000):
        for factor, code in zip(factors, codes, strict=True):
            fitted = (
                samples
                * factors[0][codes[0]]
                * factors[1][codes[1]]
                * factors[2][codes[2]]
            )
            factor *= np.bincount(code, requests) / np.bincount(code, fitted)

    expected = [
        (kind, str(name), int(count), float(factor / factors[axis].max()))
        for axis, kind in ((1, "region"), (2, "period"))
        for name, count, factor in zip(
            names[axis], np.bincount(codes[axis], samples), factors[axis], strict=True
        )
    ]
    assert_rows_equal(
        jobs.fit_demand_factors(spark, fleet_dir), expected, tolerance=1e-6
    )


def test_demand_factors_control_for_service_mix(spark):
    """Region b's factor is a millionth of a's despite a high-volume service in b. Region c shares no services."""
    counts = [(1, "a", 10**6), (1, "b", 1), (2, "b", 10**9), (3, "c", 1)]
    traffic_df = table(
        spark,
        "traffic_patterns",
        [(s, r, 12, n, at("2025-03-03 12:00")) for s, r, n in counts],
    )
    regions_df = table(spark, "cloud_regions", [{"region": name} for name in "abcd"])
    factors = {
        row.name: row.factor
        for row in fit_demand_factors(traffic_df, regions_df).collect()
    }
    assert factors.keys() == {"a", "b", "c", "weekday_peak"}
    assert factors["b"] / factors["a"] == pytest.approx(1e-6, rel=1e-4)


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    rows = jobs.forecast_region_traffic(spark, sample_dir).collect()
    forecast_error = sum(
        abs(row.actual_requests - row.forecast_requests) for row in rows
    )
    assert forecast_error < 0.85 * sum(
        abs(row.actual_requests - row.week_before_requests) for row in rows
    )


def test_forecast_covers_every_region_and_hour_of_the_last_week(spark, fleet_dir):
    query = """
        SELECT region, date_trunc('hour', timestamp), sum(requests)::BIGINT
        FROM traffic_patterns JOIN cloud_regions USING (region)
        WHERE requests IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
    """
    hourly_totals = defaultdict(
        int,
        {(region, hour): total for region, hour, total in sql_rows(fleet_dir, query)},
    )
    last_hour = max(hour for _, hour in hourly_totals).replace(hour=23)
    expected = [
        (
            region,
            hour,
            hourly_totals[region, hour],
            hourly_totals[region, hour - timedelta(weeks=1)],
        )
        for (region,) in sql_rows(fleet_dir, "SELECT region FROM cloud_regions")
        for hour in (last_hour - timedelta(hours=lag) for lag in range(168))
    ]
    actual = jobs.forecast_region_traffic(spark, fleet_dir).collect()
    assert_rows_equal([row[:4] for row in actual], expected)
    assert all(0 <= row.forecast_requests < math.inf for row in actual)


def test_backtest_does_not_leak_test_week_data(spark, sample_dir):
    fleet = Fleet(spark, sample_dir)
    altered_df = fleet.traffic.withColumn(
        "requests", F.expr("if(timestamp >= timestamp_ntz'2025-03-31', 1, requests)")
    )
    forecasts = [
        backtest_last_week(df, fleet.regions).drop("actual_requests")
        for df in (fleet.traffic, altered_df)
    ]
    assert_rows_equal(*forecasts)


def test_forecast_ahead_matches_backtest_at_same_cutoff(spark, sample_dir):
    fleet = Fleet(spark, sample_dir)
    forecast_df = forecast_ahead(
        fleet.traffic.filter("timestamp < timestamp_ntz'2025-03-31'"), fleet.regions
    )
    backtest_df = backtest_last_week(fleet.traffic, fleet.regions).join(
        fleet.regions, "region"
    )
    assert_rows_equal(
        forecast_df,
        backtest_df.selectExpr(
            *forecast_df.columns[:3], "forecast_requests * cost_per_request"
        ),
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.fit_demand_factors,
        jobs.forecast_region_traffic,
        jobs.approx_active_services,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_relay_latency_finds_long_multi_hop_routes(spark):
    chain = [
        (f"r{hop:02}", f"r{hop + 1:02}", 1.0, at("2025-03-03")) for hop in range(11)
    ]
    routes_df = relay_latency(
        table(
            spark, "regional_latency", [*chain, ("r00", "r11", 50.0, at("2025-03-03"))]
        )
    )
    assert routes_df.count() == 66
    assert_rows_equal(
        routes_df.filter("hops = 11"),
        [(date(2025, 3, 3), "r00", "r11", 11.0, 11, 50.0)],
    )


def test_projected_region_cost_matches_aggregated_demand_with_custom_profile(
    spark, messy_dir
):
    fleet = Fleet(spark, messy_dir)
    profile = DemandProfile(
        peak_hours=(20, 1), night_hours=(3, 5), peak=3, night=0.1, weekend=1.3
    )
    args = fleet.services, fleet.regions, date(2025, 3, 6), 5, profile
    hourly_df = (
        demand.project_demand(*args)
        .groupBy("region", "timestamp")
        .agg(F.sum("requests").alias("n"))
    )
    daily_df = hourly_df.groupBy("region", F.col("timestamp").cast("date")).agg(
        F.sum("n"), F.max("n")
    )
    assert_rows_equal(demand.projected_region_cost(*args).drop("cost"), daily_df)
