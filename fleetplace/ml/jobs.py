"""Data preparation, training and inference jobs for the fleet in ``data_dir``.

Training jobs save to ``output_dir``. Inference jobs take that directory as ``models_dir``; if it is omitted,
they first train and save their own model.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetplace.functions.calendar import DAYS_PER_WEEK, timestamp_ntz_literal
from fleetplace.functions.hashing import DEFAULT_SEED
from fleetplace.functions.numeric import is_true
from fleetplace.ml import (
    advice,
    backtest,
    clustering,
    coverage,
    datasets,
    drift,
    evaluation,
    explanations,
    intervals,
    retraining,
    scaling,
    splits,
    strategy_tuning,
    tuning,
)
from fleetplace.ml.datasets import LATENCY_FEATURES, LATENCY_LABEL, LatencyFeatures
from fleetplace.ml.fleet_models import FleetModels
from fleetplace.ml.models import Model, export_importances
from fleetplace.ml.splits import DEFAULT_TEST_SHARE
from fleetplace.ml.store import LATENCY, STRATEGY
from fleetplace.plans.scoring import INCUMBENT
from fleetplace.runtime import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    union_all,
)
from fleetplace.schemas import DEPLOYMENT_KEY, PLACEMENT_KEY
from fleetplace.sources.csv_files import export_plans
from fleetplace.sources.tables import Fleet, write_table


def high_traffic_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each service as high or low traffic relative to the catalog's exact median."""
    return datasets.high_traffic_label(
        Fleet(spark, data_dir).services.select("service_id", "traffic_volume_rps")
    )


def multi_region_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each placed service as single- or multi-region based on its full placement history."""
    return datasets.multi_region_label(Fleet(spark, data_dir).placement)


def latency_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join service, traffic and network features to every placement record."""
    fleet = Fleet(spark, data_dir)
    return datasets.build_latency_training_set(
        fleet.placement, _latency_features(fleet)
    )


def latency_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine features and the label for every placement record usable for training."""
    fleet = Fleet(spark, data_dir)
    features_df = _latency_features(fleet).attach(fleet.placement)
    return datasets.feature_matrix(
        features_df, PLACEMENT_KEY, LATENCY_FEATURES, LATENCY_LABEL
    )


def strategy_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the multi-region label to every service, falling back to the traffic label if only one class occurs."""
    fleet = Fleet(spark, data_dir)
    return datasets.build_strategy_training_set(fleet.services, fleet.placement)


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the placement records into training and test sets, keeping records with the same key together."""
    return splits.holdout_split(
        Fleet(spark, data_dir).placement.drop("error_rate"),
        PLACEMENT_KEY,
        test_share,
        seed,
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create a stratified train/test split of the labelled services and add balanced class weights."""
    fleet = Fleet(spark, data_dir)
    labelled_df = datasets.label_placed_services(
        fleet.services, fleet.placement
    ).select("service_id", "label")
    split_df = splits.stratified_split(
        labelled_df, ["service_id"], test_share=test_share, seed=seed
    )
    return splits.balanced_class_weights(split_df, fit_on=~F.col("is_test"))


def standardize_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date | None = None,
) -> DataFrame:
    """Convert the latency features to z-scores fitted on records before ``train_before``, and save the scaler.

    By default, the last week of records is excluded from fitting.
    """
    features_df = materialize(
        latency_feature_matrix(spark, data_dir).drop(LATENCY_LABEL)
    )
    if train_before is None:
        last_day = (
            features_df.agg(F.max("timestamp").cast("date")).first()[0] or date.today()
        )
        train_before = last_day - timedelta(days=DAYS_PER_WEEK - 1)
    features_df = features_df.withColumn(
        "is_train", is_true(F.col("timestamp") < timestamp_ntz_literal(train_before))
    )
    scaled_df, scaler = scaling.standardize(
        features_df, LATENCY_FEATURES, fit_on=F.col("is_train")
    )
    scaler.save(spark, resolve_output_folder(spark, output_dir))
    return scaled_df


def train_latency_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save the model that predicts a placement's latency."""
    return FleetModels(Fleet(spark, data_dir), output_dir).train(LATENCY)


def train_strategy_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save the model that classifies services as single- or multi-region."""
    return FleetModels(Fleet(spark, data_dir), output_dir).train(STRATEGY)


def retrain_latency_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the latency model on newer data, and promote it only if it performs better on the last week."""
    fleet = Fleet(spark, data_dir)
    tables = fleet.placement, fleet.services, fleet.traffic, fleet.latency
    return retraining.retrain_latency_model(
        *tables, FleetModels(fleet, output_dir).store
    )


def tune_latency_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = tuning.DEFAULT_SEARCH_GRID.depths,
    tree_counts: Sequence[int] = tuning.DEFAULT_SEARCH_GRID.tree_counts,
    folds: int = tuning.DEFAULT_SEARCH_GRID.folds,
) -> DataFrame:
    """Tune latency model hyperparameters with cross-validation grouped by service, then fit and save the best model."""
    fleet = Fleet(spark, data_dir)
    search_grid = tuning.SearchGrid(depths, tree_counts, folds)
    store = FleetModels(fleet, output_dir).store
    return tuning.tune_latency_model(
        fleet.placement, _latency_features(fleet), store, search_grid
    )


def tune_strategy_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = strategy_tuning.DEFAULT_DEPTHS,
    folds: int = tuning.DEFAULT_SEARCH_GRID.folds,
) -> DataFrame:
    """Tune the strategy classifier's depth with stratified cross-validation, then fit and save the best model."""
    fleet = Fleet(spark, data_dir)
    models = FleetModels(fleet, output_dir)
    tables = (fleet.services, fleet.placement)
    return strategy_tuning.tune_strategy_model(
        *tables, models.store, depths, folds, models.settings
    )


def backtest_latency_model(
    spark: SparkSession, data_dir: str, cutoffs: int = backtest.DEFAULT_CUTOFFS
) -> DataFrame:
    """Fit the latency model at each recent weekly cutoff and report its error over the following weeks."""
    fleet = Fleet(spark, data_dir)
    tables = fleet.placement, fleet.services, fleet.traffic, fleet.latency
    return backtest.backtest_latency_model(*tables, cutoffs, FleetModels.settings)


def latency_model_drift(
    spark: SparkSession,
    data_dir: str,
    drift_threshold: float = drift.DEFAULT_DRIFT_THRESHOLD,
) -> DataFrame:
    """Measure weekly drift in the latency model's features and label relative to the first week."""
    fleet = Fleet(spark, data_dir)
    return drift.latency_model_drift(
        fleet.placement, fleet.services, fleet.traffic, fleet.latency, drift_threshold
    )


def latency_prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    level: float = intervals.DEFAULT_LEVEL,
) -> DataFrame:
    """Add prediction intervals calibrated per region on held-out rows, and save the margins."""
    training, model = FleetModels(Fleet(spark, data_dir), models_dir).with_its_split(
        LATENCY
    )
    predictions_df = intervals.with_split_roles(training.counted_predictions(model))
    margins_df = intervals.calibrate(
        predictions_df.filter(F.col("role") == "calibration"), level
    )
    saved_margins_df = write_table(
        margins_df, resolve_output_folder(spark, output_dir), intervals.MARGINS
    )
    predictions_df = predictions_df.select(
        *PLACEMENT_KEY, LATENCY_LABEL, "role", "prediction", "copies"
    )
    return splits.explode_copies(
        intervals.with_intervals(predictions_df, saved_margins_df)
    )


def latency_interval_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    level: float = intervals.DEFAULT_LEVEL,
    window_days: int = coverage.DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Report per-day coverage of fixed and daily recalibrated intervals, and save the next day's margins."""
    training, model = FleetModels(Fleet(spark, data_dir), models_dir).with_its_split(
        LATENCY
    )
    calibration = coverage.RollingCalibration(
        training.held_out_predictions(model), level, window_days
    )
    write_table(
        calibration.next_margins(),
        resolve_output_folder(spark, output_dir),
        coverage.NEXT_MARGINS,
    )
    return calibration.coverage()


def explain_latency_predictions(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute per-feature contributions to the predicted latency of every service in every region."""
    scored_df, model, model_dir = _prepare_explanation_inputs(
        Fleet(spark, data_dir), models_dir
    )
    contributions_df = explanations.explain_predictions(
        scored_df, model, model_dir, [*DEPLOYMENT_KEY, "predicted_latency_ms"]
    )
    return contributions_df.select(
        *contributions_df.drop("predicted_latency_ms").columns, "predicted_latency_ms"
    )


def latency_feature_interactions(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Measure pairwise feature interactions in the latency predictions for each region."""
    return explanations.feature_interactions(
        *_prepare_explanation_inputs(Fleet(spark, data_dir), models_dir), by=["region"]
    )


def explain_plan_changes(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    baseline: str = INCUMBENT,
) -> DataFrame:
    """Attribute the change in predicted latency between the baseline and each proposed plan to the model's features."""
    fleet = Fleet(spark, data_dir)
    scored_df, model, model_dir = _prepare_explanation_inputs(fleet, models_dir)
    proposed_df = scored_df.join(fleet.plans, DEPLOYMENT_KEY, "semi")
    contributions_df = explanations.explain_predictions(
        proposed_df, model, model_dir, DEPLOYMENT_KEY
    )
    return explanations.explain_plan_changes(contributions_df, fleet.plans, baseline)


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Load both saved models and evaluate them on their holdout sets."""
    return _union_model_results(
        spark, FleetModels(Fleet(spark, data_dir), models_dir).evaluate
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Rank the features of both models by importance, and export the rankings as CSV."""
    models = FleetModels(Fleet(spark, data_dir), models_dir)
    export_dir = resolve_output_folder(spark, output_dir)

    def export_model_importances(model_type: str) -> DataFrame:
        importances_df = models.ready(model_type).importances(model_type)
        export_importances(importances_df, f"{export_dir}/{model_type}")
        return importances_df

    rank = F.row_number().over(
        Window.partitionBy("model").orderBy(F.desc("importance"), "feature")
    )
    return _union_model_results(spark, export_model_importances).withColumn(
        "importance_rank", rank
    )


def score_candidate_placements(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Use the saved model to predict the latency of every service in every region."""
    fleet = Fleet(spark, data_dir)
    models = FleetModels(fleet, models_dir)
    return advice.score_candidate_placements(
        models.load(LATENCY), models.features, fleet.placement, fleet.regions
    )


def model_driven_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    slack_ms: float = advice.DEFAULT_SLACK_MS,
) -> DataFrame:
    """Select regions by predicted latency, preferring cheaper ones where possible, and export the plan."""
    candidates_df = FleetModels(Fleet(spark, data_dir), models_dir).plan_candidates(
        slack_ms
    )
    export_plans(
        advice.candidates_to_plan(candidates_df),
        resolve_output_folder(spark, output_dir),
    )
    return candidates_df


def advise_service_strategy(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Use the saved classifier to recommend multi-region expansion, consolidation or no change for each service."""
    fleet = Fleet(spark, data_dir)
    model = FleetModels(fleet, models_dir).load(STRATEGY)
    return advice.advise_service_strategy(model, fleet.services, fleet.placement)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-region regression metrics for the previous-day latency baseline."""
    baseline_df = evaluation.previous_day_baseline(Fleet(spark, data_dir).placement)
    return evaluation.regression_metrics(
        baseline_df, LATENCY_LABEL, by=["region"]
    ).withColumnRenamed("num_rows", "num_cells")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline that classifies only non-critical services as multi-region."""
    fleet = Fleet(spark, data_dir)
    labelled_df = datasets.label_placed_services(fleet.services, fleet.placement)
    return evaluation.classification_report(
        evaluation.criticality_baseline(labelled_df)
    )


def cluster_traffic_shapes(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster services by their daily traffic profile."""
    return clustering.cluster_shapes(
        clustering.traffic_shapes(Fleet(spark, data_dir).traffic), num_clusters
    )


def _latency_features(fleet: Fleet) -> LatencyFeatures:
    return LatencyFeatures.of(fleet.services, fleet.traffic, fleet.latency)


def _prepare_explanation_inputs(
    fleet: Fleet, models_dir: str | None
) -> tuple[DataFrame, Model, str]:
    """Return all scored service-region pairs with their features, the latency model, and the model's directory."""
    models = FleetModels(fleet, models_dir)
    model_dir = models.ready(LATENCY).promoted_folder(LATENCY)
    model = Model.load(fleet.spark, model_dir)
    feature_cols = (name for name in LATENCY_FEATURES if name != "instances")
    scored_df = advice.score_candidate_placements(
        model, models.features, fleet.placement, fleet.regions, *feature_cols
    )
    return scored_df, model, model_dir


def _union_model_results(
    spark: SparkSession, compute_results: Callable[[str], DataFrame]
) -> DataFrame:
    """Compute the results for both models concurrently and union them, tagged with a ``model`` column."""

    def compute_tagged_results(model_type: str) -> DataFrame:
        return compute_results(model_type).select(F.lit(model_type).alias("model"), "*")

    return union_all(
        run_concurrently(
            spark,
            partial(compute_tagged_results, LATENCY),
            partial(compute_tagged_results, STRATEGY),
        )
    )
