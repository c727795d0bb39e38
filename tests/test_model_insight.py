"""Tests for prediction intervals, Shapley value explanations and distribution drift (Wasserstein distance)."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetplace.ml import coverage, explanations, intervals, jobs
from fleetplace.ml.datasets import LATENCY_FEATURES
from fleetplace.ml.drift import distribution_drift
from fleetplace.ml.fleet_models import FleetModels
from fleetplace.ml.models import TreeSettings
from fleetplace.ml.store import LATENCY
from fleetplace.runtime import create_small_df
from fleetplace.sources.tables import Fleet, read_table
from tests.support import assert_rows_equal, at, table, write_fleet

COUNTED_SCHEMA = (
    "region string, avg_latency_ms double, prediction double, copies bigint"
)
DATED_SCHEMA = f"timestamp timestamp_ntz, {COUNTED_SCHEMA}"


@pytest.fixture(scope="module")
def models(spark, sample_dir, tmp_path_factory):
    fleet_models = FleetModels(
        Fleet(spark, sample_dir), str(tmp_path_factory.mktemp("models"))
    )
    fleet_models.settings = TreeSettings(trees=6)
    return fleet_models


@pytest.fixture(scope="module")
def trained(models):
    return models.train(LATENCY).collect()


@pytest.mark.usefixtures("large_tables")
def test_margins_match_hand_computed_values(spark):
    rows = [("a", 10.0 + error, 10.0, 1) for error in range(-5, 4)] + [
        ("b", 0.0, 7.0, 8),
        (None, 20.0, 0.0, 2),
    ]
    margins = intervals.calibrate(create_small_df(spark, rows, COUNTED_SCHEMA))
    assert_rows_equal(margins, [("a", 0.9, 9, 5.0), (None, 0.9, 19, 20.0)])
    df = create_small_df(
        spark,
        [(region, 1.0) for region in ("a", "b", "A", None)],
        "region string, prediction double",
    )
    pooled = [(region, 1.0, -19.0, 21.0, True) for region in ("b", "A", None)]
    assert_rows_equal(
        intervals.with_intervals(df, margins), [("a", 1.0, -4.0, 6.0, False), *pooled]
    )
    small_sample_margins = intervals.calibrate(
        create_small_df(spark, rows[:8], COUNTED_SCHEMA)
    )
    assert_rows_equal(
        intervals.with_intervals(df, small_sample_margins).drop("region").distinct(),
        [(1.0, None, None, True)],
    )


def test_integer_quantile_rank_is_not_rounded_up(spark):
    df = create_small_df(
        spark, [(None, float(error), 0.0, 1) for error in range(1, 100)], COUNTED_SCHEMA
    )
    assert 0.55 * 100 > 55 == intervals.calibrate(df, level=0.55).first().margin_ms


def test_intervals_use_calibration_errors_and_reach_target_coverage(
    spark, sample_dir, models, trained, tmp_path
):
    rows = jobs.latency_prediction_intervals(
        spark, sample_dir, str(tmp_path), models.store.folder
    ).collect()

    assert Counter(
        (*row[:4], row.role != "train", row.prediction) for row in rows
    ) == Counter(map(tuple, trained))
    errors = defaultdict(list)
    for row in rows:
        for scope in {row.region, None} if row.role == "calibration" else ():
            errors[scope].append(abs(row.avg_latency_ms - row.prediction))
    margins = {
        scope: sorted(errs)[(9 * len(errs) + 8) // 10]
        for scope, errs in errors.items()
        if len(errs) >= 9
    }
    assert (
        dict(
            read_table(spark, str(tmp_path), intervals.MARGINS)[
                "region", "margin_ms"
            ].collect()
        )
        == margins
    )
    for row in rows:
        margin = margins.get(row.region, margins[None])
        is_pooled = row.region not in margins.keys() - {None}
        assert row[-3:] == (row.prediction - margin, row.prediction + margin, is_pooled)
    covered = [
        row.lower_ms <= row.avg_latency_ms <= row.upper_ms
        for row in rows
        if row.role == "test"
    ]
    num_held_out = len(covered) + len(errors[None])
    assert len(covered) / num_held_out == pytest.approx(
        0.5, abs=2.5 / math.sqrt(num_held_out)
    )
    assert np.mean(covered) == pytest.approx(0.9, abs=0.03)


def margins_before(rows, day, window_days):
    """Return (90% margin, row count) per region over the window before `day`.

    Regions with too few rows are omitted. The None key pools all regions.
    """
    errors = defaultdict(list)
    for timestamp, region, label, prediction, copies in rows:
        for scope in (
            {region, None}
            if timestamp and 0 < (day - timestamp.date()).days <= window_days
            else ()
        ):
            errors[scope] += [abs(label - prediction)] * copies
    return {
        scope: (sorted(errs)[(9 * len(errs) + 8) // 10], len(errs))
        for scope, errs in errors.items()
        if len(errs) >= 9
    }


def brute_force_coverage(rows, window_days):
    errors_by_day_region = defaultdict(list)
    for timestamp, region, label, prediction, copies in (row for row in rows if row[0]):
        errors_by_day_region[timestamp.date(), region] += [
            abs(label - prediction)
        ] * copies
    first_day = min(day for day, _ in errors_by_day_region) + timedelta(window_days)
    get_margins = cache(lambda day: margins_before(rows, day, window_days))
    for (day, region), errors in errors_by_day_region.items():
        margins = (
            lookup.get(region) or lookup.get(None, (None, 0))
            for lookup in map(get_margins, (day, first_day))
        )
        (rolling, _), (fixed, calibration_size) = margins
        rates = [
            None if margin is None else float(np.less_equal(errors, margin).mean())
            for margin in (rolling, fixed)
        ]
        is_stale = calibration_size > 0 and rates[1] < 0.9 - 3 * math.sqrt(
            0.09 / len(errors) + 0.09 / calibration_size
        )
        if day >= first_day:
            yield day, region, rolling, fixed, len(errors), *rates, is_stale


@pytest.mark.usefixtures("large_tables")
def test_rolling_margins_recover_from_drift_while_fixed_margins_go_stale(
    spark, monkeypatch
):
    monkeypatch.setattr("fleetplace.operators.skew.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("fleetplace.operators.skew._MIN_ROWS_PER_SALT", 50)
    rng = random.Random(4)
    start = at("2025-03-03 02:30")
    rows = [(None, "a", 99.0, 0.0, 500)]
    for day in [*range(12), 20]:
        for region in ["a"] * 200 + ["b"] * 100 + ["rare", None]:
            error = round(rng.gauss(0, 4 if region == "a" and day >= 6 else 1), 1)
            rows.append(
                (start + timedelta(day), region, error, 0.0, rng.choice([1, 2]))
            )

    calibration = coverage.RollingCalibration(
        create_small_df(spark, rows, DATED_SCHEMA), window_days=3
    )
    actual = calibration.coverage().collect()

    assert_rows_equal(actual, brute_force_coverage(rows, 3))
    stale_keys = {
        (row.region, row.day.day)
        for row in actual
        if row.is_stale and row.region in ("a", "b")
    }
    assert stale_keys == {("a", day) for day in [*range(9, 15), 23]}
    recovered_coverage = [
        row.rolling_coverage
        for row in actual
        if row.region == "a" and 12 <= row.day.day <= 14
    ]
    assert np.mean(recovered_coverage) == pytest.approx(0.9, abs=0.04)
    assert {row.rolling_margin_ms for row in actual if row.day.day == 23} == {None}


@pytest.mark.parametrize("copies", [0, 9])
def test_history_shorter_than_window_has_margins_but_no_coverage_rows(spark, copies):
    rows = [(at("2025-03-03"), None, 3.0, 1.0, 1)] * copies
    calibration = coverage.RollingCalibration(
        create_small_df(spark, rows, DATED_SCHEMA)
    )
    assert calibration.coverage().isEmpty()
    assert_rows_equal(
        calibration.next_margins(), [(None, 0.9, 9, 2.0)] if copies else []
    )


def test_coverage_is_evaluated_on_held_out_rows_only(
    spark, sample_dir, models, trained, tmp_path
):
    actual_df = jobs.latency_interval_coverage(
        spark, sample_dir, str(tmp_path), models.store.folder
    )

    rows = [
        (row.timestamp, row.region, row.avg_latency_ms, row.prediction, 1)
        for row in trained
        if row.is_test
    ]
    assert_rows_equal(actual_df, brute_force_coverage(rows, 7))
    margins = margins_before(
        rows, max(row[0] for row in rows if row[0]).date() + timedelta(1), 7
    )
    stored_df = read_table(spark, str(tmp_path), coverage.NEXT_MARGINS)
    assert_rows_equal(
        stored_df,
        [(region, 0.9, size, margin) for region, (margin, size) in margins.items()],
    )


@pytest.fixture(scope="module")
def explained(spark, sample_dir, models, trained):
    """Return the explanation rows keyed by deployment, then by feature."""
    rows = defaultdict(dict)
    for row in jobs.explain_latency_predictions(
        spark, sample_dir, models.store.folder
    ).collect():
        rows[row[:2]][row.feature] = row
    return dict(rows)


def test_contributions_match_brute_force_and_sum_to_prediction(
    spark, sample_dir, models, trained, explained
):
    scored = jobs.score_candidate_placements(
        spark, sample_dir, models.store.folder
    ).collect()

    base_ms = np.mean([row.prediction for row in trained if not row.is_test])
    totals = [
        (*key, base_ms + sum(row.contribution_ms for row in rows.values()))
        for key, rows in explained.items()
    ]
    assert_rows_equal(totals, [(*row[:2], row.predicted_latency_ms) for row in scored])
    nodes = load_tree_nodes(models)
    model = models.load(LATENCY)
    for key in sorted(explained)[::600]:
        rows = [explained[key][name] for name in LATENCY_FEATURES]
        value_fn, features = build_value_function(nodes, model, rows), set(
            range(len(rows))
        )
        expected = [
            enumerated_shapley_value(value_fn, feature, features - {feature})
            for feature in sorted(features)
        ]
        assert [row.contribution_ms for row in rows] == pytest.approx(
            expected, abs=1e-9
        )
        assert rows[0].base_ms == pytest.approx(base_ms)


def load_tree_nodes(models):
    node_rows = pq.read_table(
        f"{models.store.promoted_folder(LATENCY)}/trees/data"
    ).to_pylist()
    return {
        (row["treeID"], row["nodeData"]["id"]): row["nodeData"] for row in node_rows
    }


def build_value_function(nodes, model, rows):
    """Return a function mapping a feature coalition to the expected prediction for the deployment in `rows`."""
    means = model.scaler.means
    deviations = model.scaler.deviations
    tree_weights = model.trees.treeWeights
    inputs = [
        (row.feature_value - means[row.feature]) / deviations[row.feature]
        for row in rows
    ]

    def expectation(tree, node_id, coalition):
        node = nodes[tree, node_id]
        children = (node["leftChild"], node["rightChild"])
        feature = node["split"]["featureIndex"]
        if children[0] < 0:
            return node["prediction"]
        if feature in coalition:
            return expectation(
                tree,
                children[
                    inputs[feature] > node["split"]["leftCategoriesOrThreshold"][0]
                ],
                coalition,
            )
        counts = [nodes[tree, child]["impurityStats"][0] for child in children]
        return sum(
            count * expectation(tree, child, coalition)
            for count, child in zip(counts, children)
        ) / sum(counts)

    @cache
    def value_fn(coalition):
        return sum(
            weight * expectation(tree, 0, coalition)
            for tree, weight in enumerate(tree_weights)
        )

    return value_fn


def enumerated_shapley_value(value_fn, feature, other_features, given=frozenset()):
    by_size = (
        map(given.union, combinations(other_features, size))
        for size in range(len(other_features) + 1)
    )
    return float(
        np.mean(
            [
                np.mean([value_fn(s | {feature}) - value_fn(s) for s in subsets])
                for subsets in by_size
            ]
        )
    )


def test_interactions_match_brute_force(spark, sample_dir, models, explained):
    nodes = load_tree_nodes(models)
    model = models.load(LATENCY)
    features = set(range(len(LATENCY_FEATURES)))
    samples = [
        [explained[key][name] for name in LATENCY_FEATURES]
        for key in sorted(explained)[::600]
    ]
    value_fns = [build_value_function(nodes, model, sample) for sample in samples]
    expected = []
    for i, j in combinations(sorted(features), 2):
        with_j, without_j = (
            np.array(
                [
                    enumerated_shapley_value(value_fn, i, features - {i, j}, given)
                    for value_fn in value_fns
                ]
            )
            for given in (frozenset([j]), frozenset())
        )
        interactions = with_j - without_j
        stats = map(
            float, (np.abs(interactions).mean(), interactions.min(), interactions.max())
        )
        expected.append(
            (LATENCY_FEATURES[i], LATENCY_FEATURES[j], len(samples), *stats)
        )
    schema = ", ".join(f"{name} double" for name in LATENCY_FEATURES)
    df = create_small_df(
        spark, [[row.feature_value for row in sample] for sample in samples], schema
    )

    assert_rows_equal(
        explanations.feature_interactions(
            df, model, models.store.promoted_folder(LATENCY)
        ),
        expected,
    )
    assert max(row[3] for row in expected) > 0.1
    job_rows = jobs.latency_feature_interactions(
        spark, sample_dir, models.store.folder
    ).collect()
    assert sum(row.num_rows for row in job_rows) == len(expected) * len(explained)


def test_plan_changes_match_hand_computed_values(spark):
    contributions = {
        (1, "a"): (1, 1),
        (1, "b"): (5, -1),
        (1, "c"): (9, 1),
        (2, "a"): (7, 7),
        (3, "a"): (50, 50),
    }
    rows = [
        (*key, feature, float(ms))
        for key, values in contributions.items()
        for feature, ms in zip("xy", values)
    ]
    explained = create_small_df(
        spark,
        rows,
        "service_id bigint, region string, feature string, contribution_ms double",
    )
    specs = {"old": "1a 2a", "new": "1b 1b 1c 1z 2a 3a", "apart": "3a"}
    plans = table(
        spark,
        "placement_plans",
        [(int(key), host, name) for name in specs for key, host in specs[name].split()],
    )
    expected = [("new", "x", 2, 1, 3.0, 2.5), ("new", "y", 2, 0, -0.5, 2.5)]
    assert_rows_equal(
        explanations.explain_plan_changes(explained, plans, "old"), expected
    )
    assert explanations.explain_plan_changes(explained, plans, "absent").isEmpty()


def test_plan_change_contributions_sum_to_prediction_delta(
    spark, sample_dir, models, explained
):
    host_predictions = defaultdict(list)
    changes = defaultdict(list)
    for service_id, region, strategy in set(Fleet(spark, sample_dir).plans.collect()):
        if explanation := explained.get((service_id, region)):
            host_predictions[strategy, service_id].append(
                explanation["instances"].predicted_latency_ms
            )
    for (strategy, service_id), predictions in host_predictions.items():
        if strategy != "incumbent" and ("incumbent", service_id) in host_predictions:
            changes[strategy].append(
                np.mean(predictions)
                - np.mean(host_predictions["incumbent", service_id])
            )

    actual_df = jobs.explain_plan_changes(spark, sample_dir, models.store.folder)

    totals = [
        (strategy, len(deltas), float(np.mean(deltas)))
        for strategy, deltas in changes.items()
    ]
    assert totals
    assert_rows_equal(
        actual_df["strategy", "num_services", "total_change_ms"],
        totals * len(LATENCY_FEATURES),
    )


@pytest.mark.usefixtures("few_trees")
def test_single_split_explanation_matches_hand_computed_values(spark, tmp_path):
    data_dir = write_fleet(
        tmp_path,
        services=[{"service_id": 1, "dependencies": 4}, {"service_id": 2}],
        cloud_regions=[{"region": "a"}],
        service_placement=[
            (1, "a", None, 1, 50.0, 0.0),
            *[(2, "a", None, 1, 10.0, 0.0)] * 3,
        ],
    )
    actual = jobs.explain_latency_predictions(spark, data_dir).collect()
    expected = [
        (1, "a", "dependencies", 4.0, 30.0, 20.0, 50.0),
        (2, "a", "dependencies", 0.0, -10.0, 20.0, 10.0),
    ]
    assert_rows_equal([row for row in actual if row.contribution_ms != 0], expected)
    assert len(actual) == 18


@pytest.mark.usefixtures("large_tables")
def test_drift_matches_hand_computed_values(spark):
    baseline = [(1, 0.1, 7), (1, 0.1, 7), (1, 3.1, 7)]
    rows = [
        *baseline,
        *((2, *row[1:]) for row in baseline * 7),
        (3, 1.1, 5),
        (3, 1.1, 10),
    ]
    actual = distribution_drift(
        create_small_df(spark, rows, "week int, a double, b int"), "week", ["a", "b"]
    ).collect()
    drifted = [
        (3, "a", 2, 1.1, 1.1, 4 / 3, 4 / 3 / math.sqrt(2)),
        (3, "b", 2, 7.5, 7.0, 2.5, 2.5),
    ]
    assert_rows_equal(
        actual,
        [(2, "a", 21, 1.1, 1.1, 0.0, 0.0), (2, "b", 21, 7.0, 7.0, 0.0, 0.0), *drifted],
    )
    assert [row.distance for row in actual if row.week == 2] == [0, 0]
