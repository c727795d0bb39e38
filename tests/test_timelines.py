"""Tests for interval overlap joins, change point detection and sequential hypothesis testing."""

import random
import re
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetplace.experiments.sequential import sequential_test
from fleetplace.operators import jobs
from fleetplace.operators.change_points import assign_segments
from fleetplace.operators.spans import overlap_join
from fleetplace.runtime import create_small_df
from tests.support import assert_rows_equal, at, physical_plan, sql_rows, write_fleet


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize(
    ("bin_steps", "broadcast_rows"), [(1, 100_000), (7, 0), (1_000, 0)]
)
def test_overlap_join_matches_nested_loop_without_cartesian_product(
    spark, monkeypatch, bin_steps, broadcast_rows
):
    monkeypatch.setattr("fleetplace.operators.skew.MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr("fleetplace.operators.skew._MIN_ROWS_PER_SALT", 10)
    rng = random.Random(bin_steps)
    schema = "region string, start bigint, end bigint"

    def generate_spans(regions, count):
        starts = rng.sample(range(-200, 200), count)
        return [
            (rng.choice(regions), start, start + rng.choice([1, 2, 7, 60]))
            for start in starts
        ]

    left = generate_spans("aaabc", 200)
    right = generate_spans("abd", 40)
    expected = []
    for span in left:
        overlaps = [
            (*bounds, len({*range(*span[1:])} & {*range(*bounds)}))
            for region, *bounds in right
            if region == span[0]
        ]
        expected += [(*span, *overlap) for overlap in overlaps if overlap[2]] or [
            (*span, None, None, 0)
        ]

    joined_df = overlap_join(
        create_small_df(spark, left, schema),
        create_small_df(spark, right, schema),
        ["region"],
        bin_steps,
    )

    assert_rows_equal(joined_df, expected)
    assert not re.search("CartesianProduct|NestedLoopJoin", physical_plan(joined_df))


def test_incidents_during_congestion_match_hand_computed_values(spark, tmp_path):
    midnight = at("2025-03-09")
    start_date = date(2025, 3, 9)
    end_date = date(2025, 3, 10)
    readings = {
        -1: [99],
        0: [99, 99, 10],
        1: [99],
        2: [99],
        3: [99, 50],
        4: [99],
        48: [99],
        72: [-1],
    }
    probes = [
        ("b", "a", ms, midnight + timedelta(hours=hour + 0.99))
        for hour in readings
        for ms in readings[hour]
    ]
    error_rates = {0: 0.5, 1: 1.0, 2: 0.05, 3: 0.06, 4: 1.5}
    input_dir = write_fleet(
        tmp_path,
        latency_bands=[("a", "b", 1.0, 50.0)],
        regional_latency=probes,
        service_placement=[
            (7, "a", midnight + timedelta(days=day), 1, 1.0, rate)
            for day, rate in error_rates.items()
        ],
    )
    expected = [
        (
            7,
            "a",
            start_date,
            end_date,
            at("2025-03-08 23:00"),
            at("2025-03-09 03:00"),
            3,
        ),
        (
            7,
            "a",
            start_date,
            end_date,
            at("2025-03-09 04:00"),
            at("2025-03-09 05:00"),
            1,
        ),
        (7, "a", date(2025, 3, 12), date(2025, 3, 12), None, None, 0),
    ]
    assert_rows_equal(jobs.incidents_during_congestion(spark, input_dir), expected)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=8), st.sampled_from([0, 0.5, 1, 2])
)
def test_segmentation_is_optimal_and_ties_prefer_fewer_then_earlier_splits(
    values, penalty
):
    def compute_cost(splits):
        segments = (
            values[start:stop] for start, stop in pairwise([0, *splits, len(values)])
        )
        return sum(
            sum(x * x for x in seg)
            - Fraction(sum(seg) ** 2, len(seg))
            + Fraction(penalty)
            for seg in segments
        )

    best = min(
        (
            splits
            for k in range(len(values))
            for splits in combinations(range(1, len(values)), k)
        ),
        key=compute_cost,
    )
    for shift in (0, 1e3 / 7):
        assert (
            tuple(
                np.flatnonzero(
                    np.diff(assign_segments(np.array(values) + shift, penalty))
                )
                + 1
            )
            == best
        )


def test_change_points_match_quadratic_dynamic_programming(spark, fleet_dir):
    query = """
        SELECT region1, region2, list(hour ORDER BY hour), list(value ORDER BY hour)
        FROM (SELECT region1, region2, date_trunc('hour', timestamp) AS hour, ln(avg(latency_ms)) AS value
              FROM regional_latency
              WHERE COLUMNS(*) IS NOT NULL AND isfinite(latency_ms) AND latency_ms > 0 GROUP BY ALL)
        GROUP BY ALL
    """
    expected = []
    for *link, hours, values in sql_rows(fleet_dir, query):
        best = [(0.0, [0])]
        for stop in range(1, len(values) + 1):
            sums, square_sums = (
                np.cumsum(np.array(values[:stop])[::-1] ** power)[::-1]
                for power in (1, 2)
            )
            costs = (
                np.array([cost for cost, _ in best])
                + square_sums
                - sums**2 / np.arange(stop, 0, -1)
                + 0.5
            )
            start = costs.round(9).argmin()
            best.append((costs[start], [*best[start][1], stop]))
        prev_level = None
        for segment_id, (start, stop) in enumerate(pairwise(best[-1][1]), start=1):
            level = float(np.exp(np.mean(values[start:stop])))
            ratio = prev_level and level / prev_level
            prev_level = level
            expected.append(
                (
                    *link,
                    segment_id,
                    hours[start],
                    hours[stop - 1],
                    stop - start,
                    level,
                    ratio,
                )
            )
    assert_rows_equal(jobs.link_change_points(spark, fleet_dir), expected)


def test_empty_input_has_no_change_points(spark, empty_dir):
    assert jobs.link_change_points(spark, empty_dir).isEmpty()


def test_sequential_test_matches_hand_computed_values(spark):
    gains_by_plan = {"steady": [2.0, 2.0, 2.0, -6.0], "idle": [0.0, 0.0]}
    rows = [
        (plan, day, gain)
        for plan, gains in gains_by_plan.items()
        for day, gain in enumerate(gains)
    ]
    result_df = sequential_test(
        create_small_df(spark, rows, "plan string, day int, gain double"),
        ["plan"],
        "gain",
        alpha=0.3,
    )
    steady_rows = [
        (1, 1.0, False),
        (2, 3**-0.5, False),
        (3, 0.25, True),
        (4, 0.25, True),
    ]
    assert_rows_equal(
        result_df["num_days", "p_value", "is_significant"],
        [*steady_rows, (1, 1.0, False), (2, 1.0, False)],
    )


@pytest.mark.parametrize(("effect", "least", "most"), [(0, 0.005, 0.05), (0.5, 0.9, 1)])
def test_sequential_test_controls_false_positive_rate_and_detects_true_effect(
    spark, effect, least, most
):
    gains_df = spark.range(0, 300_000, 1, 4).selectExpr(
        "id % 3000 AS plan", "id AS day", f"randn(1) + {effect} AS gain"
    )
    num_significant = (
        sequential_test(gains_df, ["plan"], "gain")
        .filter("is_significant")
        .select("plan")
        .distinct()
        .count()
    )
    assert least <= num_significant / 3_000 <= most
