"""Check classifier cross-validation and latency backtesting against brute-force metrics and independent fits."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from fleetplace.ml import jobs
from fleetplace.ml.backtest import backtest_latency_model
from fleetplace.ml.datasets import (
    STRATEGY_FEATURES,
    LatencyFeatures,
    feature_matrix,
    build_strategy_training_set,
)
from fleetplace.ml.models import TreeSettings, fit_latency_model, fit_strategy_model
from fleetplace.ml.roc import roc_curve, roc_summary
from fleetplace.ml.store import STRATEGY, TUNED_STRATEGY, ModelStore
from fleetplace.ml.strategy_tuning import ROC_CURVES
from fleetplace.runtime import create_small_df
from fleetplace.sources.tables import Fleet, read_table
from tests.support import INF, NAN, assert_rows_equal, at, table


def brute_force_roc(pairs):
    """Compute the AUC, best threshold and balanced accuracy of (label, score) pairs by exhaustive comparison."""
    positives, negatives = (
        [score for label, score in pairs if label == target] for target in (1, 0)
    )

    def balanced_accuracy(cutoff):
        return round(
            (
                fmean(score >= cutoff for score in positives)
                + fmean(score < cutoff for score in negatives)
            )
            / 2,
            12,
        )

    best_accuracy, threshold = max(
        (balanced_accuracy(cutoff), cutoff) for cutoff in {*positives, *negatives}
    )
    return (
        fmean((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives),
        threshold,
        best_accuracy,
    )


@pytest.mark.usefixtures("large_tables")
def test_auc_matches_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr("fleetplace.operators.ordering.SORTED_BLOCK_BITS", 3)
    rng = random.Random(1)
    groups = {
        digits: [
            (label, round(rng.gauss(label, 1), digits))
            for label in rng.choices([0, 1, 1], k=300)
        ]
        for digits in (-2, 0, 2)
    }
    invalid_rows = [
        (0, None, 1.0),
        (0, 2, 1.0),
        (0, 1, None),
        (0, 0, NAN),
        (None, 1, 1.0),
    ]
    rows = (
        [(group, *pair) for group, pairs in groups.items() for pair in pairs]
        + invalid_rows
        + [(9, 1, 0.5)]
    )

    curves_df = roc_curve(
        create_small_df(spark, rows, "model int, label int, probability double"),
        ["model"],
    )

    expected = [(group, *brute_force_roc(pairs)) for group, pairs in groups.items()]
    assert_rows_equal(
        roc_summary(curves_df, ["model"]), [*expected, (9, None, None, None)]
    )


@pytest.mark.usefixtures("few_trees")
def test_every_service_is_scored_out_of_fold(spark, sample_dir, tmp_path):
    fleet = Fleet(spark, sample_dir)
    store = ModelStore(spark, str(tmp_path))

    rows = jobs.tune_strategy_model(
        spark, sample_dir, store.folder, depths=(1, 4), folds=2
    ).collect()

    depth_4_rows = [row for row in rows if row.max_depth == 4]
    class_counts = Counter((row.label, row.fold) for row in depth_4_rows)
    assert (
        len({(row.service_id, row.fold) for row in rows})
        == len(depth_4_rows)
        == len(rows) / 2
    )
    assert all(
        abs(class_counts[label, 1] - class_counts[label, 2]) <= 1 for label in (0, 1)
    )

    labelled_df = build_strategy_training_set(fleet.services, fleet.placement)
    matrix_df = feature_matrix(labelled_df, ["service_id"], STRATEGY_FEATURES, "label")
    held_out_scores = {
        row.service_id: row.probability for row in depth_4_rows if row.fold == 2
    }
    is_held_out = F.col("service_id").isin(*held_out_scores)
    scored_df = fit_strategy_model(
        matrix_df.filter(~is_held_out), TreeSettings(3, 4)
    ).predict(matrix_df.filter(is_held_out))
    assert_rows_equal(
        scored_df.select("service_id", "probability"), held_out_scores.items()
    )

    expected = {
        depth: brute_force_roc([row[3:5] for row in rows if row.max_depth == depth])
        for depth in (1, 4)
    }
    best = max(expected, key=lambda depth: expected[depth][0])
    assert_rows_equal(
        {(row[0], *row[5:]) for row in rows},
        [(depth, *roc, depth == best) for depth, roc in expected.items()],
    )
    assert store.load(TUNED_STRATEGY).trees.getMaxDepth() == best and not store.has(
        STRATEGY
    )
    assert read_table(spark, store.folder, ROC_CURVES).count() == len(
        {(row[0], row.probability) for row in rows}
    )


def test_backtest_matches_independent_fits_at_each_cutoff(spark):
    rng = random.Random(2)
    start = at("2025-03-03")
    settings = TreeSettings(trees=2, depth=3)
    service_days = [
        (key, start + timedelta(days=day))
        for key in range(9)
        for day in range(2 * key, 21)
    ]
    placement = [
        (key or None, "a", day, key % 3, 10.0 * key + day.day + rng.random(), 0.0)
        for key, day in service_days
    ]
    placement += [
        *placement[::7],
        (1, "a", None, 1, 9e9, 0.0),
        (1, "a", at("2025-05-01"), 1, NAN, 0.0),
    ]
    traffic = [
        (key, "a", 0, (key if day.day < 12 else 99 - 9 * key) * day.day, day)
        for key, day in service_days
    ]
    services_df = table(spark, "services", [{"service_id": 3, "cpu_cores": INF}])
    probes_df = table(spark, "regional_latency", [])

    tables = (
        table(spark, "service_placement", placement),
        services_df,
        table(spark, "traffic_patterns", traffic),
        probes_df,
    )
    result_df = backtest_latency_model(*tables, cutoffs=3, settings=settings)

    valid_rows = [row for row in placement[:-2] if row[0] != 3]
    errors_by_group = defaultdict(list)
    for cutoff in (date(2025, 3, 9), date(2025, 3, 16)):
        train, test = (
            [row for row in valid_rows if (row[2].date() > cutoff) == is_test]
            for is_test in (False, True)
        )
        traffic_df = table(
            spark,
            "traffic_patterns",
            [row for row in traffic if row[4].date() <= cutoff],
        )
        features = LatencyFeatures.of(services_df, traffic_df, probes_df)
        train_df = table(spark, "service_placement", train)
        model = fit_latency_model(
            train_df.withColumn("copies", F.lit(1)), features, settings
        )
        for row in model.predict(
            features.attach(table(spark, "service_placement", test))
        ).collect():
            history = [
                record
                for record in train
                if row.service_id and record[0] == row.service_id
            ]
            predictions = row.prediction, fmean(
                record[4] for record in history or train
            )
            weeks_ahead = math.ceil((row.timestamp.date() - cutoff).days / 7)
            errors_by_group[cutoff, weeks_ahead, not history].append(
                [pred - row.avg_latency_ms for pred in predictions]
            )

    def compute_metrics(errors, baseline):
        return (
            len(errors),
            math.hypot(*errors) / len(errors) ** 0.5,
            fmean(errors),
            math.hypot(*baseline) / len(errors) ** 0.5,
        )

    assert len(errors_by_group) == 6
    assert_rows_equal(
        result_df,
        [
            (*key, *compute_metrics(*zip(*pairs, strict=True)))
            for key, pairs in errors_by_group.items()
        ],
    )


def test_empty_fleet_returns_empty_backtest_and_fails_tuning(spark, empty_dir):
    assert jobs.backtest_latency_model(spark, empty_dir).isEmpty()
    with pytest.raises(ValueError, match="each class"):
        jobs.tune_strategy_model(spark, empty_dir)
