"""Tests that interval coverage scores only held-out records and that scoring inputs are deduplicated."""

from itertools import product
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from fleetplace.ml import coverage, jobs
from fleetplace.ml.datasets import LatencyFeatures
from fleetplace.ml.fleet_models import FleetModels
from fleetplace.ml.splits import explode_copies
from fleetplace.ml.training import LatencyTraining
from fleetplace.operators import skew
from fleetplace.schemas import PLACEMENT_KEY
from tests.support import INF, SimulatedCrash, assert_rows_equal, at, table


def test_coverage_scores_only_held_out_records(spark, messy_dir, monkeypatch):
    is_test_values = set()

    def predict(df):
        is_test_values.update(row.is_test for row in df.collect())
        return df.withColumn("prediction", F.lit(1.0))

    model = SimpleNamespace(predict=predict)
    monkeypatch.setattr(
        FleetModels,
        "with_its_split",
        lambda models, purpose: (models._training(purpose), model),
    )
    with patch.object(
        coverage, "RollingCalibration", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        jobs.latency_interval_coverage(spark, messy_dir)
    assert is_test_values == {True}


@pytest.mark.parametrize("rows_per_salt", [10, 10_000])
def test_deployment_is_scored_once_per_instance_count(
    spark, monkeypatch, rows_per_salt
):
    monkeypatch.setattr(skew, "_MIN_ROWS_PER_SALT", rows_per_salt)
    deployments = list(product((1, 2, None), ("a", None), (3, 0, None)))
    scored_counts = []
    days = [at(f"2025-03-{day}") for day in (10, 10, *range(11, 20))]
    placement = [
        (key, region, day, instances, 1.0, 0.0)
        for key, region, instances in deployments
        for day in days
    ]
    services = table(
        spark,
        "services",
        [{"service_id": 1, "cpu_cores": 20.0}, {"service_id": 2, "cpu_cores": INF}],
    )
    features = LatencyFeatures.of(
        services,
        table(spark, "traffic_patterns", []),
        table(spark, "regional_latency", []),
    )

    def predict(df):
        scored_counts.append(df.count())
        return df.withColumn("prediction", F.col("cpu_cores") + F.col("instances"))

    training = LatencyTraining(table(spark, "service_placement", placement), features)
    actual_df = explode_copies(
        training.counted_predictions(SimpleNamespace(predict=predict))
    )

    expected = [
        (*row[:3], 20.0 * (row[0] == 1) + (row[3] or 0))
        for row in placement
        if row[0] != 2
    ]
    assert_rows_equal(actual_df.select(*PLACEMENT_KEY, "prediction"), expected)
    assert scored_counts == [8]
