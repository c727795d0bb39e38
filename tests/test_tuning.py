"""Tests that cross-validation groups folds by service and matches independent fits for each parameter combination."""

import json
import math
from collections import Counter
from functools import partial
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetplace.functions.numeric import is_finite
from fleetplace.ml import jobs
from fleetplace.ml.datasets import LATENCY_FEATURES, LatencyFeatures, all_finite
from fleetplace.ml.evaluation import regression_metrics
from fleetplace.ml.models import TreeSettings, fit_latency_model
from fleetplace.ml.store import LATENCY, TUNED_LATENCY, ModelStore
from fleetplace.ml.tuning import FOLD_SCORES, with_folds
from fleetplace.runtime import run_concurrently
from fleetplace.sources.tables import Fleet, read_table
from tests.support import assert_rows_equal, collect_rows, write_fleet

PARAM_GRID = {"depths": (1, 3), "tree_counts": (1, 3), "folds": 2}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return ModelStore(spark, str(tmp_path_factory.mktemp("tuned")))


@pytest.fixture(scope="module")
def tuned(spark, messy_dir, store):
    return jobs.tune_latency_model(
        spark, messy_dir, store.folder, **PARAM_GRID
    ).collect()


def pooled_rmse(rows):
    return math.sqrt(
        sum(row.num_rows * row.rmse**2 for row in rows)
        / sum(row.num_rows for row in rows)
    )


@pytest.mark.usefixtures("large_tables")
def test_folds_are_grouped_by_service_and_balanced(spark):
    df = spark.range(3_000).select(
        F.when(F.col("id") < 2_000, F.col("id") % 1_001).alias("service_id")
    )
    assignments = set(collect_rows(with_folds(df, "service_id", 4)))
    assert len(assignments) == len(dict(assignments)) == 1_002
    assert Counter(fold for _, fold in assignments) == {1: 251, 2: 251, 3: 250, 4: 250}
    assert (
        set(collect_rows(with_folds(df.repartition(3), "service_id", 4))) == assignments
    )
    assert set(collect_rows(with_folds(df, "service_id", 4, seed=1))) != assignments


def test_validation_rmse_matches_independent_fits_on_training_folds(
    spark, messy_dir, tuned
):
    fleet = Fleet(spark, messy_dir)
    features = LatencyFeatures.of(fleet.services, fleet.traffic, fleet.latency).stored()
    placement_df = fleet.placement.filter(is_finite("avg_latency_ms")).withColumn(
        "copies", F.lit(1)
    )

    def fit_and_score(depth, num_trees, fold):
        held_out_ids = {str(row.service_id) for row in tuned if row.fold == fold}
        is_held_out = F.coalesce(
            F.col("service_id").cast("string"), F.lit("None")
        ).isin(held_out_ids)
        model = fit_latency_model(
            placement_df.filter(~is_held_out), features, TreeSettings(num_trees, depth)
        )
        predictions_df = model.predict(
            features.attach(placement_df.filter(is_held_out)).filter(
                all_finite(LATENCY_FEATURES)
            )
        )
        scores = regression_metrics(
            predictions_df, "avg_latency_ms", by=["service_id"]
        ).collect()
        return [
            (depth, num_trees, row.service_id, fold, row.num_rows, row.rmse)
            for row in scores
        ]

    fits = (
        partial(fit_and_score, *params)
        for params in product(PARAM_GRID["depths"], PARAM_GRID["tree_counts"], (1, 2))
    )
    assert_rows_equal(
        [row[:6] for row in tuned],
        [row for rows in run_concurrently(spark, *fits) for row in rows],
    )
    assert None in {row.service_id for row in tuned}


def test_best_model_is_saved_separately_with_settings_and_fold_scores(
    spark, tuned, store
):
    best = min(tuned, key=lambda row: row.cv_rmse)
    for row in tuned:
        assert row.cv_rmse == pytest.approx(
            pooled_rmse([other for other in tuned if other[:2] == row[:2]])
        )
        assert row.is_best == (row[:2] == best[:2])
    fold_scores = read_table(spark, store.folder, FOLD_SCORES).collect()
    for *params, fold, _, rmse in fold_scores:
        assert rmse == pytest.approx(
            pooled_rmse(
                [row for row in tuned if [*row[:2]] == params and row.fold == fold]
            )
        )

    saved_scores = json.loads(
        Path(store.promoted_folder(TUNED_LATENCY), "scores.json").read_text()
    )
    tree_model = store.load(TUNED_LATENCY).trees
    assert (
        saved_scores["settings"]["depth"],
        saved_scores["settings"]["trees"],
    ) == best[:2]
    assert (tree_model.getMaxDepth(), tree_model.getNumTrees) == best[:2]
    assert len(saved_scores["folds"]) == len(fold_scores) == 8 and not store.has(
        LATENCY
    )
    root_cover = (
        store.load(TUNED_LATENCY)
        .ensemble(spark, store.promoted_folder(TUNED_LATENCY))
        .cover[0]
    )
    assert root_cover == sum(row.num_rows for row in tuned if row.is_best)


def test_tie_selects_smallest_model_and_extra_folds_stay_empty(spark, tmp_path):
    input_dir = write_fleet(
        tmp_path,
        service_placement=[(key, "a", None, 1, 5.0 * key, 0.0) for key in (1, 2)],
    )
    rows = jobs.tune_latency_model(
        spark, input_dir, depths=(2, 1), tree_counts=(2, 1), folds=5
    ).collect()
    assert {(row.fold, row.rmse) for row in rows} == {(1, 5.0), (2, 5.0)}
    assert {row[:2] for row in rows if row.is_best} == {(1, 1)}


def test_tuning_raises_without_services(spark, empty_dir):
    with pytest.raises(ValueError, match="two services"):
        jobs.tune_latency_model(spark, empty_dir)
