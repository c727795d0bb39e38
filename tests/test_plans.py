"""Tests for planners with no SQL equivalent, using sequential reference implementations and invariants."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetplace.cli import discover_jobs
from fleetplace.definitions import get_job_sql
from fleetplace.operators.jobs import pair_latency_features
from fleetplace.operators.regions import collect_regions
from fleetplace.plans import jobs
from fleetplace.plans.compliance import find_plan_violations
from fleetplace.plans.rules import baseline_plan
from fleetplace.sources.csv_files import read_plans
from fleetplace.sources.tables import Fleet
from fleetplace.streaming.jobs import stream_current_placement
from fleetplace.workflows.jobs import compare_planners
from tests.support import assert_rows_equal, at, collect_rows, sql_rows, write_fleet


class Network:
    """In-memory reference model of a fleet's demand and link latencies."""

    def __init__(self, data_dir):
        self.prices = dict(
            sql_rows(
                data_dir,
                "SELECT region, cost_per_request FROM cloud_regions ORDER BY 1",
            )
        )
        links = sql_rows(data_dir, get_job_sql(pair_latency_features))
        self.links = {(a, b): ms for a, b, ms, _ in links if ms is not None}
        self.slowest = max(self.links.values())
        self.nearest = cache(self._nearest)
        self.demand = defaultdict(dict)
        demand_sql = "SELECT service_id, region, avg(requests) AS w FROM traffic_patterns GROUP BY ALL HAVING w > 0"
        for service, region, requests in sql_rows(data_dir, demand_sql):
            if None not in (service, region):
                self.demand[service][region] = requests

    def link(self, region, host):
        return self.links.get((region, host), 2.0 if region == host else self.slowest)

    def _nearest(self, region, hosts):
        return min(hosts, key=lambda host: (self.link(region, host), host))

    def latency(self, service, hosts):
        demand = self.demand[service]
        total_ms = sum(
            requests * self.link(region, self.nearest(region, hosts))
            for region, requests in demand.items()
        )
        return round(total_ms / sum(demand.values()), 6)

    def cost(self, service, hosts):
        demand = self.demand.get(service, {})
        return sum(
            requests * self.prices[self.nearest(region, hosts)]
            for region, requests in demand.items()
        )


def test_greedy_placement_matches_sequential_reference(spark, fleet_dir):
    network, expected = Network(fleet_dir), []
    for service in network.demand:
        hosts, current_ms = [], math.inf
        while len(hosts) < 4:
            best_ms, host = min(
                (network.latency(service, (*hosts, h)), h)
                for h in network.prices
                if h not in hosts
            )
            if round(current_ms - best_ms, 6) <= 5:
                break
            hosts, current_ms = [*hosts, host], best_ms
            expected.append((service, len(hosts), host, best_ms))
    assert_rows_equal(jobs.greedy_placement(spark, fleet_dir), expected, tolerance=2e-6)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("fleet", "headroom"), [("sample_dir", 1.25), ("messy_dir", 1.0)]
)
def test_capacity_assignment_matches_sequential_reference(
    spark, request, fleet, headroom
):
    data_dir = request.getfixturevalue(fleet)
    network = Network(data_dir)
    capacity = math.ceil(headroom * len(network.demand) / len(network.prices))
    candidates = [
        (network.latency(service, (h,)), service, h)
        for service in network.demand
        for h in network.prices
    ]
    assignments, host_load = {}, Counter()
    for latency, service, host in sorted(candidates):
        if service not in assignments and host_load[host] < capacity:
            assignments[service] = (service, host, latency)
            host_load[host] += 1
    assert_rows_equal(
        jobs.capacity_assignment(spark, data_dir, headroom),
        assignments.values(),
        tolerance=2e-6,
    )


@pytest.mark.parametrize(
    "job",
    [
        "greedy_placement",
        "capacity_assignment",
        "optimize_fleet_placement",
        "baseline_plan",
        "recommend_plan",
    ],
)
def test_empty_fleet_produces_empty_plan(spark, empty_dir, job):
    assert discover_jobs()[job](spark, empty_dir).isEmpty()


@pytest.mark.usefixtures("few_trees")
def test_planners_are_compared_on_the_same_traffic(spark, messy_dir):
    network = Network(messy_dir)
    from_clause = f"FROM ({get_job_sql(stream_current_placement)}) SEMI JOIN services USING (service_id)"
    hosts = dict(
        sql_rows(
            messy_dir, f"SELECT service_id, list(region) {from_clause} GROUP BY ALL"
        )
    )
    requests = {
        service: sum(network.demand[service].values())
        for service in hosts
        if service in network.demand
    }
    total_ms = sum(
        volume * network.latency(service, tuple(hosts[service]))
        for service, volume in requests.items()
    )

    scores = {row.strategy: row for row in compare_planners(spark, messy_dir).collect()}

    assert [row.total_requests for row in scores.values()] == pytest.approx(
        [sum(requests.values())] * 8
    )
    assert {"model", "capacity", "optimized"} < scores.keys()
    assert scores["today"].avg_latency_ms == pytest.approx(
        total_ms / sum(requests.values())
    )
    assert scores["today"].deployments == sum(
        len(hosts[service]) for service in requests
    )
    assert scores["greedy"].avg_latency_ms < scores["random"].avg_latency_ms


def test_baseline_samples_counts_and_regions_uniformly(spark, sample_dir):
    services = spark.range(20_000).toDF("service_id")
    regions = Fleet(spark, sample_dir).regions
    plan = baseline_plan(services, regions).collect()
    tolerance = 2.5 / math.sqrt(len(plan))

    assert all(
        row.regions == sorted(set(row.regions)) and len(row.regions) == row.num_regions
        for row in plan
    )
    counts = Counter(row.num_regions for row in plan)
    usage = Counter(name for row in plan for name in row.regions)
    assert [counts[size] / len(plan) for size in (2, 3, 4)] == pytest.approx(
        [1 / 3] * 3, abs=tolerance
    )
    assert [count / len(plan) for count in usage.values()] == pytest.approx(
        [3 / 16] * 16, abs=tolerance
    )


def test_baseline_depends_on_seed_not_partitioning_or_order(spark, sample_dir):
    fleet = Fleet(spark, sample_dir)
    plan = sorted(collect_rows(baseline_plan(fleet.services, fleet.regions)))
    assert (
        sorted(
            collect_rows(
                baseline_plan(
                    fleet.services.repartition(7), fleet.regions.orderBy(F.rand())
                )
            )
        )
        == plan
    )
    assert (
        sorted(collect_rows(baseline_plan(fleet.services, fleet.regions, seed=1)))
        != plan
    )


def test_baseline_is_capped_by_available_regions(spark, sample_dir):
    fleet = Fleet(spark, sample_dir)
    assert {
        row.num_regions
        for row in baseline_plan(fleet.services, fleet.regions.limit(3)).collect()
    } == {2, 3}


def test_baseline_exports_one_row_per_service_and_region(spark, messy_dir, tmp_path):
    plan = jobs.baseline_plan(spark, messy_dir, str(tmp_path)).collect()
    expected = [
        (row.service_id, region, "control") for row in plan for region in row.regions
    ]
    assert_rows_equal(read_plans(spark, str(tmp_path)), expected)


def test_collect_regions_raises_above_max_regions(spark):
    with pytest.raises(ValueError, match="more than 5 rows"):
        collect_regions(spark.range(6).toDF("region"), max_regions=5)


@pytest.mark.parametrize(("num_regions", "busy"), [(4, 4), (150, 9)])
def test_optimizer_assigns_enough_hosts_to_meet_latency_budget(
    spark, tmp_path, num_regions, busy
):
    names = [f"region-{i:03d}" for i in range(num_regions)]
    unknown_region_links = [(f"typo-{i}", names[0], 500.0, None) for i in range(2_500)]
    data_dir = write_fleet(
        tmp_path,
        services=[(1, "everywhere", 1024, 1.0, True, 10, 0)],
        cloud_regions=[
            (name, None, 0.01 + i / 1000, 1.0) for i, name in enumerate(names)
        ],
        regional_latency=unknown_region_links,
        traffic_patterns=[(1, name, 0, 100, None) for name in names[-busy:]],
        service_placement=[
            (1, name, at("2025-03-03"), 4, 1.0, 0.0) for name in names[-busy:]
        ],
    )
    actual_df = jobs.optimize_fleet_placement(spark, data_dir, critical_budget_ms=10.0)
    expected = [(name, 4, 2.0, "placed") for name in names[-busy:]]
    assert_rows_equal(
        actual_df.select("region", "instances", "user_latency_ms", "status"), expected
    )
