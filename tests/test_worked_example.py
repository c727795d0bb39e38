"""Check job outputs against hand-computed results for a five-service fleet."""

import pytest
from pyspark.sql import functions as F

from fleetplace.ml import jobs as ml
from fleetplace.ml.datasets import build_strategy_training_set
from fleetplace.operators import jobs as reports
from fleetplace.plans import jobs as plans
from fleetplace.plans.scoring import plan_improvements
from fleetplace.runtime import create_small_df
from fleetplace.sources.tables import Fleet
from tests.support import assert_rows_equal, collect_rows, write_fleet

EAST = "us-east-1"
WEST = "us-west-2"
EUROPE = "eu-west-1"
SOUTH = "ap-southeast-1"
NORTH = "ap-northeast-1"


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    services = [
        (1, True, 1000),
        (2, False, 4000),
        (3, False, 4000),
        (4, True, 2000),
        (5, False, 3000),
    ]
    traffic = [
        *[
            (1, EAST, 9, 100),
            (1, EAST, 10, 300),
            (1, WEST, 9, 100),
            (3, EUROPE, 22, 49),
        ],
        *[
            (2, EAST, 9, 400),
            (2, WEST, 9, 300),
            (2, EUROPE, 9, 200),
            (2, SOUTH, 9, 200),
        ],
    ]
    probes = [
        *[(EAST, EAST, 2), (EAST, WEST, 70), (WEST, WEST, 2), (WEST, EAST, 60)],
        *[(EUROPE, EAST, 90), (EUROPE, EAST, 110), (SOUTH, EAST, 200)],
    ]
    placements = [
        (1, EAST),
        (1, EAST),
        (2, EAST),
        (2, EUROPE),
        (3, EUROPE),
        (3, NORTH),
        (4, WEST),
    ]
    plans_by_strategy = {
        "incumbent": [
            [EAST, EUROPE],
            [EUROPE, SOUTH],
            [EUROPE, NORTH],
            [EAST, WEST],
            [EAST, EUROPE],
        ],
        "proposal": [
            [EAST, WEST],
            [EAST, WEST, SOUTH],
            [EUROPE],
            [EAST, WEST],
            [EUROPE, EAST, WEST],
        ],
    }
    prices = {EAST: 0.05, WEST: 0.06, EUROPE: 0.07, SOUTH: 0.08, NORTH: 0.09}
    return write_fleet(
        tmp_path_factory.mktemp("example"),
        services=[
            (key, f"service-{key}", 512, 1.0, is_critical, rate, 0)
            for key, is_critical, rate in services
        ],
        traffic_patterns=[(*row, None) for row in traffic],
        regional_latency=[(*row, None) for row in probes],
        service_placement=[
            {"service_id": service_id, "region": region}
            for service_id, region in placements
        ],
        placement_plans=[
            (service_id, region, strategy)
            for strategy, service_regions in plans_by_strategy.items()
            for service_id, regions in enumerate(service_regions, start=1)
            for region in regions
        ],
        cloud_regions=[
            (region, "cloud", price, 1.0) for region, price in prices.items()
        ],
    )


def test_top_services_breaks_ties_by_lowest_id(spark, example):
    assert reports.top_services(spark, example, k=1).first().service_id == 2


def test_mean_traffic_rounds_half_up(spark, example):
    assert (EUROPE, 249, 125.0, 2) in collect_rows(
        reports.traffic_by_region(spark, example)
    )


def test_high_latency_threshold_is_exclusive(spark, example):
    assert_rows_equal(
        reports.high_latency_pairs(spark, example), [(SOUTH, EAST, 200.0)]
    )


def test_fleet_summary_counts_regions_with_traffic(spark, example):
    assert_rows_equal(reports.fleet_summary(spark, example), [(5, 4, 1649, 76.29)])


def test_traffic_stddev_requires_two_samples(spark, example):
    features_df = reports.traffic_features(spark, example).filter("service_id = 1")
    expected = [
        (1, EAST, 200.0, 141.421356, 300, 2, 0.703589),
        (1, WEST, 100.0, None, 100, 1, None),
    ]
    assert_rows_equal(features_df, expected, tolerance=1e-6)


def test_outbound_latency_includes_intra_region_probes(spark, example):
    expected = [
        (WEST, 31.0, 1, True),
        (EAST, 36.0, 2, True),
        (EUROPE, 100.0, 3, False),
        (SOUTH, 200.0, 4, False),
    ]
    assert_rows_equal(plans.outbound_latency_ranking(spark, example), expected)


def test_latency_pivot_infers_destinations(spark, example):
    pivot_df = reports.latency_pivot(spark, example, destinations=None)
    assert pivot_df.columns == ["region1", "us_east_1", "us_west_2"]
    expected = [
        (SOUTH, 200.0, None),
        (EUROPE, 100.0, None),
        (EAST, 2.0, 70.0),
        (WEST, 60.0, 2.0),
    ]
    assert_rows_equal(pivot_df, expected, ordered=True)


def test_service_without_placements_has_null_label(spark, example):
    labels_df = (
        ml.strategy_training_set(spark, example)
        .orderBy("service_id")
        .select("label", "label_kind")
    )
    assert collect_rows(labels_df) == [
        (label, "multi_region") for label in (0, 1, 1, 0, None)
    ]


def test_single_class_falls_back_to_traffic_label(spark, example):
    fleet = Fleet(spark, example)
    labelled_df = build_strategy_training_set(
        fleet.services, fleet.placement.filter(F.col("service_id").isin(2, 3))
    )
    labels_df = labelled_df.orderBy("service_id").select("label", "label_kind")
    assert collect_rows(labels_df) == [
        (label, "high_traffic") for label in (0, 1, 1, 0, 0)
    ]


def test_recommendation_uses_all_three_rules(spark, example):
    plan_df = plans.recommend_plan(spark, example).drop("strategy")
    lowest_latency = [(1, WEST, "latency", 31.0), (2, EAST, "latency", 36.0)]
    expected = [
        *[
            (service_id, *placement)
            for service_id in (1, 4)
            for placement in lowest_latency
        ],
        *[
            (2, 1, EAST, "traffic", 400.0),
            (2, 2, WEST, "traffic", 300.0),
            (2, 3, SOUTH, "traffic", 200.0),
        ],
        (3, 1, EUROPE, "traffic", 49.0),
    ]
    assert_rows_equal(plan_df.filter("service_id <> 5"), expected)

    fallback_rows = plan_df.filter("service_id = 5").orderBy("slot").collect()
    assert [(row.slot, row.rule, row.score) for row in fallback_rows] == [
        (slot, "fallback", None) for slot in (1, 2, 3)
    ]
    assert (
        len({row.region for row in fallback_rows} & {EAST, WEST, EUROPE, SOUTH, NORTH})
        == 3
    )


def test_plan_metrics_and_improvements(spark, example):
    metrics = [
        ("incumbent", 10, 649.0, 110.923077, 43.43, 2.0, 35.820896),
        ("proposal", 11, 1249.0, 63.12, 73.43, 2.2, 34.219269),
    ]
    assert_rows_equal(plans.plan_metrics(spark, example), metrics, tolerance=1e-6)
    improvements = [("proposal", 43.095700, -69.076675, 4.349776)]
    assert_rows_equal(
        plans.plan_improvements(spark, example), improvements, tolerance=1e-6
    )


def test_improvements_match_reference_values_to_full_precision(spark):
    # Reference values from a saved report: latency, cost and critical latency per arm, and the reported reductions.
    arms = [
        ("incumbent", 114.30821763097148, 963234.2061527779, 113.80035557003376),
        ("proposal", 108.68522063698082, 902063.7020092593, 104.26008331417714),
    ]
    reductions = [("proposal", 4.919153767355334, 6.350532793871361, 8.310315946745126)]
    schema = "strategy string, avg_latency_ms double, total_cost double, critical_services_latency_ms double"
    assert_rows_equal(
        plan_improvements(create_small_df(spark, arms, schema)),
        reductions,
        tolerance=1e-12,
    )
