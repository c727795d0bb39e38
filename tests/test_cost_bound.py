"""Tests that the Lagrangian cost bound matches its shadow prices, is a valid lower bound and is near the dual optimum."""

import random
from functools import partial
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from fleetplace.plans import jobs
from fleetplace.runtime import run_concurrently
from tests.support import assert_rows_equal, write_fleet


def feasible_host_set_costs(demand, latency, prices, latency_budget, min_hosts):
    """Return the cost of each host set that meets a service's requirements. Latency ties go to the first host."""

    def mean_latency(hosts):
        return round(demand @ latency[:, hosts].min(axis=1) / (demand.sum() or 1), 6)

    all_hosts = list(range(len(prices)))
    latency_budget = max(latency_budget or np.inf, mean_latency(all_hosts))
    sizes = range(min(min_hosts, len(prices)), len(prices) + 1)
    host_sets = (
        list(hosts) for size in sizes for hosts in combinations(all_hosts, size)
    )
    feasible_sets = (
        hosts for hosts in host_sets if mean_latency(hosts) <= latency_budget
    )
    return {
        tuple(hosts): demand @ prices[hosts][latency[:, hosts].argmin(axis=1)]
        for hosts in feasible_sets
    }


def test_brute_force_optimum_is_between_lower_bound_and_plan_cost(spark, tmp_path):
    rng = random.Random(4)
    regions = "abc"
    prices = np.array([1.0, 2.0, 4.0])
    latency = np.array([[2.0, 30.0, 80.0], [35.0, 2.0, 40.0], [90.0, 45.0, 2.0]])
    demand = np.array([[rng.randrange(1, 100) for _ in regions] for _ in range(6)])
    requirements = [
        (None, 1, 2),
        (40.0, 1, 1),
        (25.0, 2, 1),
        (1.0, 1, 1),
        (None, 99, 1),
        (60.0, 1, 3),
    ]
    sizes = np.array(
        [[rng.choice([1, 2]), rng.choice([100, 300])] for _ in requirements]
    )
    limits = np.array([[7, 1_100], [12, 1_500], [40, 9_000]])
    data_dir = write_fleet(
        tmp_path,
        services=[
            {"service_id": key, "cpu_cores": cpu, "memory_mb": mb}
            for key, (cpu, mb) in enumerate(sizes)
        ],
        service_requirements=[(key, *req) for key, req in enumerate(requirements)],
        cloud_regions=[
            (name, None, price, None) for name, price in zip(regions, prices)
        ]
        + [("d", None, None, None)],
        capacity_pools=[(i, regions[i], *limit) for i, limit in enumerate(limits)],
        regional_latency=[
            (regions[src], regions[dst], ms, None)
            for (src, dst), ms in np.ndenumerate(latency)
        ],
        traffic_patterns=[
            (key, regions[i], 0, count, None)
            for (key, i), count in np.ndenumerate(demand)
        ],
    )

    tasks = (
        partial(job, spark, data_dir)
        for job in (jobs.placement_cost_bound, jobs.placement_regrets)
    )
    rows, regrets = (
        sorted(result.collect()) for result in run_concurrently(spark, *tasks)
    )

    service_options = []
    for service_demand, size, (budget, min_hosts, instances) in zip(
        demand, sizes, requirements, strict=True
    ):
        feasible = feasible_host_set_costs(
            service_demand, latency, prices, budget, min_hosts
        ).items()
        service_options.append(
            [
                (cost, instances * np.outer(np.isin(range(3), hosts), size))
                for hosts, cost in feasible
            ]
        )

    def lagrangian_bound(shadow_prices):
        return (
            sum(
                min(cost + (shadow_prices * usage).sum() for cost, usage in options)
                for options in service_options
            )
            - (shadow_prices * limits).sum()
        )

    feasible_plans = (
        plan
        for plan in product(*service_options)
        if (sum(usage for _, usage in plan) <= limits).all()
    )
    optimum = min(sum(cost for cost, _ in plan) for plan in feasible_plans)
    shadow_prices = np.array([row[3:5] for row in rows])
    [(uncapacitated_cost, bound, plan_cost, gap)] = {row[5:] for row in rows}
    assert [row[:3] for row in rows] == [
        (name, *limit) for name, limit in zip(regions, limits)
    ] and shadow_prices.min() >= 0
    assert (uncapacitated_cost, bound, gap) == pytest.approx(
        (
            lagrangian_bound(0),
            lagrangian_bound(shadow_prices),
            100 * (plan_cost / bound - 1),
        )
    )
    assert uncapacitated_cost < bound <= optimum <= plan_cost
    perturbations = np.random.default_rng(0).normal(0, [3, 0.03], (2_000, 3, 2))
    assert (
        max(
            lagrangian_bound(np.maximum(shadow_prices + delta, 0))
            for delta in perturbations
        )
        <= 1.002 * bound
    )

    min_charges = [
        min(cost + (shadow_prices * usage).sum() for cost, usage in options)
        for options in service_options
    ]
    placements = zip(regrets, requirements, sizes, strict=True)
    slack = limits - sum(
        req[2] * np.outer(np.isin([*regions], row.regions), size)
        for row, req, size in placements
    )
    assert [row.least_charge for row in regrets] == pytest.approx(min_charges)
    assert min(row.regret for row in regrets) > -1e-9
    assert sum(row.regret for row in regrets) + (
        shadow_prices * slack
    ).sum() == pytest.approx(plan_cost - bound)


@pytest.mark.parametrize("cores", [4.0, 1.0])
def test_cost_bound_with_spare_and_insufficient_capacity(spark, tmp_path, cores):
    data_dir = write_fleet(
        tmp_path,
        services=[{"service_id": 1, "cpu_cores": 2.0}, {"service_id": 2}],
        cloud_regions=[("a", None, 0.5, None)],
        capacity_pools=[(1, "a", cores, None)],
        traffic_patterns=[(1, "a", 0, 10, None)],
    )
    row = jobs.placement_cost_bound(spark, data_dir).first()
    if cores > 2:
        assert_rows_equal([row], [("a", cores, 0, 0.0, 0.0, 5.0, 5.0, 5.0, 0.0)])
    else:
        assert (
            row[-3:] == (pytest.approx(5 + row.cpu_price), None, None)
            and 0 < row.cpu_price < 100
        )


def test_handles_empty_services_and_regions(spark, empty_dir, tmp_path):
    data_dir = write_fleet(
        tmp_path,
        cloud_regions=[("a", None, 0.5, None)],
        capacity_pools=[(1, "a", 1.0, 2)],
    )
    assert_rows_equal(
        jobs.placement_cost_bound(spark, data_dir),
        [("a", 1.0, 2, 0.0, 0.0, 0.0, 0.0, 0.0, None)],
    )
    assert jobs.placement_cost_bound(spark, empty_dir).isEmpty()
    assert jobs.placement_regrets(spark, empty_dir).isEmpty()
