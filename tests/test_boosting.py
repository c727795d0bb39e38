"""Tests that gradient boosting on array blocks builds the same trees as MLlib, without its shuffles and checkpoints."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from fleetplace.ml import boosting, histograms, models
from fleetplace.ml.datasets import LATENCY_FEATURES
from fleetplace.runtime import materialize


def examples(spark, num_rows):
    """Generate synthetic training examples with constant, low-cardinality and high-cardinality features."""
    cardinalities = zip(
        LATENCY_FEATURES, [1, 2, 5, 64, 65, 300, 10**6, 10**6, 12], strict=True
    )
    df = spark.range(num_rows).select(
        F.col("id").alias("service_id"),
        *(
            F.pmod(F.xxhash64("id", F.lit(name)), cardinality).alias(name)
            for name, cardinality in cardinalities
        ),
    )
    label_expr = "sin(avg_requests / 9) * dependencies + sqrt(cv_requests) / 200 + instances % 3 + service_id % 7 AS label"
    extra_exprs = (
        "'a' AS region",
        "1 + service_id % 4 AS weight",
        "DATE '2025-03-03' AS last_day",
    )
    return materialize(df.selectExpr("*", label_expr, *extra_exprs))


@pytest.mark.parametrize(
    ("count", "trees", "depth"), [(1, 2, 2), (40, 12, 3), (12_000, 3, 4)]
)
def test_gbt_predictions_match_mllib(spark, monkeypatch, count, trees, depth):
    monkeypatch.setattr(models, "_BOOSTED_ROWS_PER_TASK", 5_000)
    df = examples(spark, count)
    settings = models.TreeSettings(trees, depth)

    model = models.fit_gbt_model(df, settings)

    features = array_to_vector(F.array(*model.scaler.z_scores())).alias("features")
    train_df = models.repartition_deterministically(df, ["service_id"]).select(
        features, "label", "weight"
    )
    regressor = GBTRegressor(
        maxIter=trees,
        maxDepth=depth,
        maxBins=settings.bins,
        stepSize=0.05,
        seed=settings.seed,
    )
    mllib_model = models.Model(
        model.scaler, regressor.setWeightCol("weight").fit(train_df)
    )
    test_df = examples(spark, 500)
    actual, expected = (
        m.predict(test_df).select("service_id", "prediction").collect()
        for m in (model, mllib_model)
    )
    assert np.array(sorted(actual)) == pytest.approx(
        np.array(sorted(expected)), abs=1e-9
    )


def test_each_tree_level_runs_one_stage(spark):
    df = examples(spark, 500)
    sc = spark.sparkContext
    stage_counts = []
    for num_trees in (1, 4):
        sc.setLocalProperty("spark.jobGroup.id", group := f"boosting {num_trees} trees")
        models.fit_gbt_model(df, models.TreeSettings(num_trees, depth=2))
        sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        stage_ids = {
            stage
            for job in tracker.getJobIdsForGroup(group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        stage_counts.append(
            sum(
                bool(stage and stage.numCompletedTasks)
                for stage in map(tracker.getStageInfo, stage_ids)
            )
        )
    assert stage_counts[1] - stage_counts[0] == 3 * 2


def test_histogram_subtraction_aggregates_only_lower_weight_child_of_large_nodes(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    histogram_counts = []
    bins = rng.integers(0, 16, (3, 5_000), np.uint8)
    block = (
        bins,
        np.sin(bins[0]) + bins[1] / 9 + rng.random(5_000),
        rng.integers(500, 900, 5_000),
        np.zeros(5_000),
    )

    def fake_map(aggregate):
        histogram_counts.append(len(result := aggregate(block)))
        return SimpleNamespace(treeReduce=lambda *_: result)

    fake_rdd = SimpleNamespace(getNumPartitions=lambda: 1, map=fake_map)
    thresholds = [np.arange(15.0)] * 3
    tree = boosting._grow_tree(fake_rdd, thresholds, depth=4, factor=2.0)
    assert histogram_counts == [1, 1, 2, 4]

    monkeypatch.setattr(boosting, "_MIN_DERIVED_WEIGHT", np.inf)
    baseline_tree = boosting._grow_tree(fake_rdd, thresholds, depth=4, factor=2.0)
    assert tree.splits == baseline_tree.splits and tree.sums == pytest.approx(
        baseline_tree.sums, rel=1e-9
    )


@pytest.mark.parametrize(
    ("weights", "size"), [([1.0, 255.0], 1), ([1.0, 70_000.0], 4), ([0.5, 2.0], 8)]
)
def test_weights_use_smallest_lossless_dtype(weights, size):
    unpacked = histograms.unpack(
        [np.zeros(1)], (bytes(2), bytes(16), np.array(weights).tobytes())
    )[2]
    assert (unpacked.tolist(), unpacked.itemsize) == (weights, size)
