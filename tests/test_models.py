"""Tests for model accuracy on held-out rows, model persistence and the jobs that apply the models."""

import csv
import json
import math
from collections import defaultdict
from datetime import date
from functools import partial
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from fleetplace.definitions import get_job_sql
from fleetplace.ml import jobs
from fleetplace.ml.datasets import LATENCY_FEATURES, STRATEGY_FEATURES, LatencyFeatures
from fleetplace.ml.models import Model, TreeSettings
from fleetplace.ml.retraining import retrain_latency_model
from fleetplace.ml.scaling import Scaler
from fleetplace.ml.store import LATENCY, STRATEGY, ModelStore
from fleetplace.ml.training import LatencyTraining, StrategyTraining
from fleetplace.runtime import run_concurrently
from fleetplace.sources.csv_files import read_plans
from fleetplace.sources.files import Folder
from fleetplace.sources.tables import Fleet
from tests.support import SimulatedCrash, assert_rows_equal, sql_rows, table

# A small ensemble for pipeline tests where model accuracy does not matter.
FEW_TREES = TreeSettings(trees=3)


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path))


@pytest.fixture(scope="module")
def models(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def retrained_models(tmp_path_factory):
    return tmp_path_factory.mktemp("retrained")


@pytest.fixture(scope="module")
def trained(spark, sample_dir, models, retrained_models):
    """Run the three full-size training jobs concurrently and return their rows keyed by job."""
    job_dirs = {
        jobs.train_latency_model: models,
        jobs.train_strategy_model: models,
        jobs.retrain_latency_model: retrained_models,
    }
    results = run_concurrently(
        spark,
        *(partial(job, spark, sample_dir, str(path)) for job, path in job_dirs.items()),
    )
    return {
        job: result.collect() for job, result in zip(job_dirs, results, strict=True)
    }


@pytest.fixture
def latency_rows(trained):
    return trained[jobs.train_latency_model]


@pytest.fixture
def strategy_rows(trained):
    return trained[jobs.train_strategy_model]


def rmse(pairs):
    return math.sqrt(
        np.mean([(label - prediction) ** 2 for label, prediction in pairs])
    )


def balanced_accuracy(rows):
    return np.mean(
        [
            np.mean([row.prediction == label for row in rows if row.label == label])
            for label in (0, 1)
        ]
    )


def read_usable_records(data_dir):
    matrix_sql = get_job_sql(jobs.latency_feature_matrix)
    return sql_rows(
        data_dir,
        f"SELECT service_id, region, timestamp, avg_latency_ms FROM ({matrix_sql})",
    )


def load_saved_scores(spark, models, purpose):
    return json.loads(
        Path(
            ModelStore(spark, str(models)).promoted_folder(purpose), "scores.json"
        ).read_text()
    )


def test_latency_model_beats_mean_baseline_on_held_out_rows(
    spark, sample_dir, models, latency_rows
):
    assert_rows_equal(
        [row[:4] for row in latency_rows], read_usable_records(sample_dir)
    )
    test_rows = [row for row in latency_rows if row.is_test]
    assert len(test_rows) / len(latency_rows) == pytest.approx(
        0.2, abs=2.5 / math.sqrt(len(latency_rows))
    )

    train_mean = np.mean(
        [row.avg_latency_ms for row in latency_rows if not row.is_test]
    )
    test_rmse = rmse((row.avg_latency_ms, row.prediction) for row in test_rows)
    assert test_rmse <= 0.7 * rmse(
        (row.avg_latency_ms, train_mean) for row in test_rows
    )
    scores = load_saved_scores(spark, models, LATENCY)
    assert (scores["num_rows"], scores["rmse"]) == pytest.approx(
        (len(test_rows), test_rmse)
    )


def test_reloaded_latency_model_gives_same_predictions(
    spark, sample_dir, models, latency_rows
):
    actual_df = (
        ModelStore(spark, str(models))
        .load(LATENCY)
        .predict(jobs.latency_feature_matrix(spark, sample_dir))
    )
    assert_rows_equal(
        actual_df.drop(*LATENCY_FEATURES),
        [(*row[:4], row.prediction) for row in latency_rows],
    )


def test_strategy_model_meets_balanced_accuracy_thresholds(
    spark, models, strategy_rows
):
    assert balanced_accuracy([row for row in strategy_rows if not row.is_test]) >= 0.75
    assert balanced_accuracy([row for row in strategy_rows if row.is_test]) >= 0.7

    scores = load_saved_scores(spark, models, STRATEGY)
    assert sum(scores["class_distribution"].values()) == len(strategy_rows)
    support_by_class = {
        entry["class_name"]: entry["support"] for entry in scores["test_report"]
    }
    assert all(
        support_by_class[name] == round(size / 5)
        for name, size in scores["class_distribution"].items()
    )


def test_advice_uses_reloaded_classifier(spark, sample_dir, models, strategy_rows):
    advice_rows = jobs.advise_service_strategy(spark, sample_dir, str(models)).collect()
    labelled = {
        row.service_id: (row.label, row.prediction)
        for row in advice_rows
        if row.label is not None
    }
    assert labelled == {
        row.service_id: (row.label, row.prediction) for row in strategy_rows
    }
    assert all(row.prediction == (row.probability > 0.5) for row in advice_rows)
    assert {(row.label, row.prediction, row.advice) for row in advice_rows} == {
        (0, 0, "keep"),
        (1, 1, "keep"),
        (0, 1, "expand"),
        (1, 0, "consolidate"),
        (None, 0, "start_single"),
        (None, 1, "start_multi"),
    }


@pytest.mark.usefixtures("trained")
def test_feature_importances_are_ranked_and_normalized(
    spark, sample_dir, models, tmp_path
):
    ranking = jobs.feature_importance(
        spark, sample_dir, str(tmp_path), str(models)
    ).collect()
    for model, features in (
        ("latency", LATENCY_FEATURES),
        ("strategy", STRATEGY_FEATURES),
    ):
        rows = sorted(
            (row for row in ranking if row.model == model),
            key=lambda row: -row.importance,
        )
        assert sorted(row.feature for row in rows) == sorted(features)
        assert [row.importance_rank for row in rows] == list(
            range(1, len(features) + 1)
        )
        assert sum(row.importance for row in rows) == pytest.approx(1)
        (csv_path,) = (tmp_path / model / "importance.csv").glob("part-*")
        records = csv.DictReader(csv_path.read_text().splitlines())
        assert [
            (record["feature"], float(record["importance"])) for record in records
        ] == [row[1:3] for row in rows]


def test_latency_split_gains_sum_to_training_error_reduction(
    spark, models, latency_rows
):
    labels, predictions = np.array(
        [
            (row.avg_latency_ms, row.prediction)
            for row in latency_rows
            if not row.is_test
        ]
    ).T
    sse_drop = ((labels - labels.mean()) ** 2).sum() - (
        (labels - predictions) ** 2
    ).sum()
    store = ModelStore(spark, str(models))
    gains = store.load(LATENCY).split_gains(spark, store.promoted_folder(LATENCY))
    assert sum(gains.values()) == pytest.approx(sse_drop)
    assert_rows_equal(
        store.importances(LATENCY),
        [(name, gain / sse_drop) for name, gain in gains.items()],
        tolerance=1e-6,
    )


def test_causal_features_rank_highest_on_large_fleet(spark, sample_dir):
    ranking = jobs.feature_importance(
        spark, str(Path(sample_dir).with_name("sf0.1"))
    ).collect()
    ranks = {(row.model, row.feature): row.importance_rank for row in ranking}
    assert ranks["latency", "dependencies"] <= 5
    assert {
        ranks["strategy", "latency_critical"],
        ranks["strategy", "traffic_volume_rps"],
    } == {1, 2}


def test_saved_models_are_evaluated_on_held_out_rows(
    spark, sample_dir, models, latency_rows, strategy_rows
):
    files_before = set(models.rglob("*"))
    scores = {
        row[:3]: row.value
        for row in jobs.evaluate_saved_models(spark, sample_dir, str(models)).collect()
    }

    latency_test, strategy_test = (
        [row for row in rows if row.is_test] for rows in (latency_rows, strategy_rows)
    )
    train_mean = np.mean(
        [row.avg_latency_ms for row in latency_rows if not row.is_test]
    )
    expected = {
        ("latency", "all", "train_rows"): len(latency_rows) - len(latency_test),
        ("latency", "all", "test_rows"): len(latency_test),
        ("latency", "all", "rmse"): rmse(
            (row.avg_latency_ms, row.prediction) for row in latency_test
        ),
        ("latency", "all", "baseline_rmse"): rmse(
            (row.avg_latency_ms, train_mean) for row in latency_test
        ),
        ("strategy", "all", "test_rows"): len(strategy_test),
        ("strategy", "all", "accuracy"): np.mean(
            [row.label == row.prediction for row in strategy_test]
        ),
        ("strategy", "class_1", "support"): sum(row.label for row in strategy_test),
        ("strategy", "macro_avg", "recall"): balanced_accuracy(strategy_test),
    }
    assert len(scores) == 26
    assert {key: scores[key] for key in expected} == pytest.approx(expected)
    assert set(models.rglob("*")) == files_before


@pytest.mark.usefixtures("few_trees")
def test_evaluating_other_dataset_retrains_without_replacing_promoted_model(
    spark, sample_dir, messy_dir, store
):
    jobs.train_strategy_model(spark, sample_dir, store.folder)
    promoted_dir = store.promoted_folder(STRATEGY)
    scores = jobs.evaluate_saved_models(spark, messy_dir, store.folder)
    assert_rows_equal(scores, jobs.evaluate_saved_models(spark, messy_dir))
    assert store.promoted_folder(STRATEGY) == promoted_dir


@pytest.mark.usefixtures("few_trees")
def test_jobs_train_models_when_models_dir_is_omitted(spark, messy_dir, store):
    for train in (jobs.train_latency_model, jobs.train_strategy_model):
        train(spark, messy_dir, store.folder)
    for job in (
        jobs.score_candidate_placements,
        jobs.model_driven_plan,
        jobs.advise_service_strategy,
    ):
        assert_rows_equal(
            job(spark, messy_dir), job(spark, messy_dir, models_dir=store.folder)
        )


@pytest.mark.usefixtures("trained")
def test_release_interrupted_at_any_write_keeps_previous_model(spark, models, store):
    old_model, new_model = map(ModelStore(spark, str(models)).load, (LATENCY, STRATEGY))
    store.release(LATENCY, old_model)
    for cls, method in (
        (Scaler, "save"),
        (Model, "split_gains"),
        (Folder, "publish_json"),
    ):
        with patch.object(cls, method, side_effect=SimulatedCrash), pytest.raises(
            SimulatedCrash
        ):
            store.release(LATENCY, new_model)
    loaded = store.load(LATENCY)
    assert (loaded.scaler, loaded.trees.toDebugString) == (
        old_model.scaler,
        old_model.trees.toDebugString,
    )


@pytest.mark.usefixtures("trained")
@pytest.mark.parametrize(
    ("saved_in", "last_seen"),
    [("retrained_models", "2025-03-30"), ("models", "2025-04-06")],
)
def test_promoted_model_is_retained_only_without_test_leakage(
    spark, sample_dir, store, request, saved_in, last_seen
):
    store.release(
        LATENCY, ModelStore(spark, str(request.getfixturevalue(saved_in))).load(LATENCY)
    )
    promoted_dir = store.promoted_folder(LATENCY)
    fleet = Fleet(spark, sample_dir)
    assert store.load(LATENCY).cutoff_day.isoformat() == last_seen
    trials = retrain_latency_model(
        fleet.placement, fleet.services, fleet.traffic, fleet.latency, store, FEW_TREES
    )
    should_retain = saved_in == "retrained_models"
    assert trials.filter("is_promoted").count() == (not should_retain)
    assert (store.promoted_folder(LATENCY) == promoted_dir) == should_retain


@pytest.mark.usefixtures("trained")
def test_candidates_cover_all_regions_and_track_observations(spark, sample_dir, models):
    expected_sql = """
        SELECT s.service_id, r.region,
               (SELECT coalesce(ceil(avg(instances)), 1)::BIGINT FROM service_placement
                WHERE service_id = s.service_id),
               (SELECT avg(avg_latency_ms) FROM service_placement
                WHERE service_id = s.service_id AND region = r.region AND isfinite(avg_latency_ms))
        FROM services s, cloud_regions r WHERE isinf(cpu_cores) IS NOT TRUE
    """
    scored = jobs.score_candidate_placements(spark, sample_dir, str(models)).collect()
    assert_rows_equal([row[:4] for row in scored], sql_rows(sample_dir, expected_sql))
    observed = [row[3:] for row in scored if row.observed_latency_ms is not None]
    assert rmse(observed) <= 0.7 * np.std([label for label, _ in observed])


@pytest.mark.usefixtures("trained")
def test_model_plan_prefers_cheapest_regions_within_latency_tolerance(
    spark, fleet_dir, models, tmp_path
):
    query = """
        SELECT DISTINCT service_id, region, cost_per_request, latency_critical
        FROM services JOIN traffic_patterns USING (service_id) JOIN cloud_regions USING (region)
        WHERE isinf(cpu_cores) IS NOT TRUE AND requests IS NOT NULL AND isfinite(cost_per_request)
          AND region IN (SELECT region1 FROM regional_latency WHERE isfinite(latency_ms))
    """
    eligible = sql_rows(fleet_dir, query)
    candidates = jobs.model_driven_plan(
        spark, fleet_dir, str(tmp_path), str(models)
    ).collect()
    assert_rows_equal([row[:3] for row in candidates], [row[:3] for row in eligible])

    by_service, expected = defaultdict(list), []
    for row in candidates:
        by_service[row.service_id].append(row)
    for service, is_critical in {(row[0], row[3]) for row in eligible}:
        rows = by_service[service]
        limit_ms = min(row.predicted_latency_ms for row in rows) + 5
        fast = sorted(
            (row.cost_per_request, row.region)
            for row in rows
            if row.predicted_latency_ms <= limit_ms
        )
        slow = sorted(
            (row.predicted_latency_ms, row.region)
            for row in rows
            if row.predicted_latency_ms > limit_ms
        )
        expected += [
            (service, region, "model")
            for _, region in (fast + slow)[: 2 if is_critical else 3]
        ]
    assert_rows_equal(
        [(*row[:2], "model") for row in candidates if row.is_chosen], expected
    )
    assert_rows_equal(read_plans(spark, str(tmp_path)), expected)


def test_retraining_promotes_the_better_model(
    spark, sample_dir, trained, retrained_models
):
    trials = trained[jobs.retrain_latency_model]

    labels = [
        (timestamp.date(), label)
        for _, _, timestamp, label in read_usable_records(sample_dir)
        if timestamp
    ]
    test_labels = [label for day, label in labels if day > date(2025, 3, 30)]
    expected = []
    for name, cutoff in (
        ("current", date(2025, 3, 23)),
        ("retrained", date(2025, 3, 30)),
    ):
        train_labels = [label for day, label in labels if day <= cutoff]
        mean = np.mean(train_labels)
        expected.append(
            (
                name,
                cutoff,
                len(train_labels),
                len(test_labels),
                rmse((label, mean) for label in test_labels),
            )
        )
    assert_rows_equal([trial[:5] for trial in trials], expected)
    assert all(trial.rmse <= 0.8 * trial.baseline_rmse for trial in trials)

    (promoted,) = [trial for trial in trials if trial.is_promoted]
    assert promoted.rmse == min(trial.rmse for trial in trials)
    model_dirs = [
        scores_path.parent for scores_path in retrained_models.glob("*/scores.json")
    ]
    saved_models = {
        path.name.split("-")[1]: Model.load(spark, str(path)) for path in model_dirs
    }
    assert saved_models.keys() == {"current", "retrained"}
    assert (
        ModelStore(spark, str(retrained_models)).load(LATENCY).scaler
        == saved_models[promoted.model].scaler
    )


def test_retraining_ignores_traffic_after_cutoff(spark, messy_dir, store):
    fleet = Fleet(spark, messy_dir)
    before_cutoff = F.expr("timestamp < timestamp_ntz'2025-03-29'")
    trials = [
        retrain_latency_model(
            fleet.placement, fleet.services, traffic, fleet.latency, store, FEW_TREES
        )
        for traffic in (fleet.traffic, fleet.traffic.filter(before_cutoff))
    ]
    assert_rows_equal(*trials)


def test_latency_training_handles_bad_records_and_is_deterministic(
    spark, messy_dir, store
):
    fleet = Fleet(spark, messy_dir)
    features = LatencyFeatures.of(fleet.services, fleet.traffic, fleet.latency).stored()
    first_run, second_run = (
        LatencyTraining(placement, features, FEW_TREES).run(store).collect()
        for placement in (fleet.placement, fleet.placement.repartition(5))
    )
    assert_rows_equal([row[:4] for row in first_run], read_usable_records(messy_dir))
    assert all(math.isfinite(row.prediction) for row in first_run)
    assert_rows_equal(second_run, first_run)


def test_classifier_falls_back_to_traffic_label_without_placements(
    spark, sample_dir, store
):
    # Using an Observation makes the session unserializable, along with any model that references it.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    fleet = Fleet(spark, sample_dir)
    rows = (
        StrategyTraining(fleet.services, fleet.placement.limit(0)).run(store).collect()
    )
    assert {row.label_kind for row in rows} == {"high_traffic"}
    assert balanced_accuracy([row for row in rows if row.is_test]) > 0.9


def test_models_trained_on_single_example_have_no_splits(spark, store):
    services = table(spark, "services", [(1, "only", 512, 1.0, True, 10, 0)])
    placement = table(spark, "service_placement", [(1, "a", None, 1, 25.0, 0.0)] * 10)
    features = LatencyFeatures.of(
        services,
        table(spark, "traffic_patterns", []),
        table(spark, "regional_latency", []),
    )

    assert {
        row.prediction
        for row in LatencyTraining(placement, features, FEW_TREES).run(store).collect()
    } == {25.0}
    assert_rows_equal(
        StrategyTraining(services, placement, FEW_TREES).run(store),
        [(1, 0, "high_traffic", False, 0)],
    )
    assert {
        row.importance
        for purpose in (LATENCY, STRATEGY)
        for row in store.importances(purpose).collect()
    } == {0.0}


def test_loading_from_empty_store_raises(store):
    with pytest.raises(FileNotFoundError, match="No latency model"):
        store.load(LATENCY)


def test_training_without_rows_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="no usable training rows"):
        jobs.train_latency_model(spark, empty_dir)


def test_clustering_converges_to_compact_clusters(spark, sample_dir):
    query = """
        SELECT service_id, sum(n)::BIGINT, list(mean ORDER BY hour)
        FROM (SELECT service_id, hour(timestamp) AS hour, count(*) AS n, avg(requests) AS mean FROM traffic_patterns
              WHERE service_id IS NOT NULL AND timestamp IS NOT NULL AND requests >= 0 GROUP BY 1, 2)
        GROUP BY ALL HAVING count(*) = 24 AND sum(mean) > 0 ORDER BY 1
    """
    services = sql_rows(sample_dir, query)
    actual = (
        jobs.cluster_traffic_shapes(spark, sample_dir).orderBy("service_id").collect()
    )
    assert [row[:2] for row in actual] == [row[:2] for row in services]

    shapes = np.array([np.divide(means, sum(means)) for _, _, means in services])
    clusters = np.array([row.cluster for row in actual])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [shapes[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((shapes[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(shapes)), clusters]
    assert [row.squared_distance for row in actual] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.98
    assert (
        assigned_distances.sum() <= 0.65 * ((shapes - shapes.mean(axis=0)) ** 2).sum()
    )


def test_services_without_all_24_hours_are_not_clustered(spark, messy_dir):
    assert jobs.cluster_traffic_shapes(spark, messy_dir).isEmpty()
