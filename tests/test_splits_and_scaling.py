"""Test that train/test splits are unbiased and reproducible, and that scalers are fit on training rows only."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetplace.ml import jobs
from fleetplace.ml.datasets import feature_matrix, fill_missing
from fleetplace.ml.scaling import Scaler, standardize
from fleetplace.ml.splits import (
    split_with_counts,
    holdout_split,
    stratified_split,
    explode_copies,
)
from fleetplace.runtime import create_small_df
from fleetplace.schemas import PLACEMENT_KEY
from fleetplace.sources.tables import Fleet
from tests.support import INF, NAN, assert_rows_equal, sql_rows


def is_about_a_fifth(flags):
    return abs(sum(flags) / len(flags) - 0.2) <= 2.5 / math.sqrt(len(flags))


def test_holdout_preserves_rows_and_keeps_duplicate_keys_in_same_split(
    spark, fleet_dir
):
    split_df = jobs.holdout_split(spark, fleet_dir)
    assert_rows_equal(
        split_df.drop("is_test"), Fleet(spark, fleet_dir).placement.drop("error_rate")
    )

    assignments = split_df.select(*PLACEMENT_KEY, "is_test").distinct().collect()
    assert len(assignments) == len({row[:3] for row in assignments})
    assert is_about_a_fifth([row.is_test for row in assignments])
    for region, size in Counter(row.region for row in assignments).items():
        assert size < 100 or is_about_a_fifth(
            [row.is_test for row in assignments if row.region == region]
        )


@pytest.mark.parametrize("split", [holdout_split, stratified_split])
def test_splits_ignore_order_and_partitioning(spark, split):
    df = spark.range(2000).withColumn("label", (F.col("id") % 7 == 0).cast("int"))
    assert_rows_equal(
        split(df.orderBy(F.desc("id")).repartition(3), ["id"]), split(df, ["id"])
    )
    assert not split(df, ["id"], seed=1).exceptAll(split(df, ["id"])).isEmpty()
    assert is_about_a_fifth(
        [row.is_test for row in split(df, ["id"]).filter("id < 1000").collect()]
    )


def test_stratified_split_has_exact_test_fraction_and_balanced_class_weights(
    spark, fleet_dir
):
    labels_sql = """
        SELECT service_id, (count(DISTINCT region) > 1)::INTEGER
        FROM services JOIN service_placement USING (service_id) GROUP BY ALL
    """
    rows = jobs.stratified_split(spark, fleet_dir).collect()
    assert_rows_equal([row[:2] for row in rows], sql_rows(fleet_dir, labels_sql))
    train_counts = Counter(row.label for row in rows if not row.is_test)
    for label, size in Counter(row.label for row in rows).items():
        assert size - train_counts[label] == round(size / 5)
    assert all(
        row.class_weight
        == pytest.approx(train_counts.total() / (2 * train_counts[row.label]))
        for row in rows
    )


def test_class_too_small_to_split_stays_in_training_set(spark):
    df = spark.range(5).withColumn("label", (F.col("id") < 2).cast("int"))
    counts_df = (
        stratified_split(df, ["id"])
        .groupBy("label")
        .agg(F.count_if("is_test"), F.count("is_test"))
    )
    assert_rows_equal(counts_df, [(0, 1, 3), (1, 0, 2)])


def test_split_with_counts_distributes_duplicates_proportionally(spark):
    df = spark.range(90_000).select(
        F.when(F.col("id") >= 30_001, F.col("id")).alias("value")
    )
    split_df = explode_copies(split_with_counts(df))
    assert_rows_equal(split_df.groupBy("value").count(), df.groupBy("value").count())
    assert split_df.filter("is_test AND value IS NULL").count() in (6000, 6001)
    assert is_about_a_fifth([row.is_test for row in split_df.collect()])


def test_scaler_uses_population_stddev_of_training_rows(spark):
    df = create_small_df(
        spark,
        [(True, 1, 0.1), (True, 3, 0.1), (False, 100, 2.1)],
        "train boolean, x int, flat double",
    )
    scaled_df, _ = standardize(df, ["x", "flat"], fit_on=F.col("train"))
    assert_rows_equal(
        scaled_df, [(True, -1.0, 0.0), (True, 1.0, 0.0), (False, 98.0, 2.0)]
    )


def test_scaler_applies_frequency_weights(spark):
    weighted_df = create_small_df(
        spark, [(1.0, 3), (5.0, 1)], "x double, copies bigint"
    )
    assert Scaler.fit(weighted_df, ["x"], copies="copies") == Scaler(
        {"x": 2.0}, {"x": math.sqrt(3)}
    )


def test_saved_scaler_reproduces_the_z_scores(spark, messy_dir, tmp_path):
    scaled_df = jobs.standardize_features(spark, messy_dir, str(tmp_path))
    z_scores = Scaler.load(spark, str(tmp_path)).z_scores()
    recomputed_df = jobs.latency_feature_matrix(spark, messy_dir).select(
        *PLACEMENT_KEY, *z_scores
    )
    assert_rows_equal(recomputed_df, scaled_df.drop("is_train"))


def test_z_scores_are_null_without_training_rows(spark, messy_dir):
    scaled_df = jobs.standardize_features(
        spark, messy_dir, train_before=date(2000, 1, 1)
    )
    assert_rows_equal(scaled_df.drop(*PLACEMENT_KEY).distinct(), [(False, *[None] * 9)])


def test_missing_values_are_filled_and_infinite_rows_dropped(spark):
    df = create_small_df(
        spark,
        [(1, None, None), (2, NAN, True), (3, INF, False)],
        "id int, x double, flag boolean",
    )
    filled_df = fill_missing(df, ["x", "flag"])
    assert_rows_equal(filled_df, [(1, 0.0, False), (2, 0.0, True), (3, INF, False)])
    assert_rows_equal(
        feature_matrix(filled_df, ["id"], ["x"], "flag"),
        [(1, 0.0, False), (2, 0.0, True)],
    )
    assert feature_matrix(df, ["id"], ["x"], "flag").isEmpty()
