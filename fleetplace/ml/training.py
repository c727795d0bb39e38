"""Train, evaluate and save the latency and strategy models."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplace.functions.numeric import is_finite
from fleetplace.ml.datasets import (
    CLASS_NAMES,
    LATENCY_FEATURES,
    LATENCY_LABEL,
    STRATEGY_FEATURES,
    LatencyFeatures,
    all_finite,
    feature_matrix,
    fill_missing,
    build_strategy_training_set,
)
from fleetplace.ml.evaluation import classification_report, regression_metrics
from fleetplace.ml.models import (
    DEFAULT_SETTINGS,
    Model,
    TreeSettings,
    fit_latency_model,
    fit_strategy_model,
)
from fleetplace.ml.splits import split_with_counts, stratified_split, explode_copies
from fleetplace.ml.store import LATENCY, STRATEGY, ModelStore
from fleetplace.operators.reports import class_distribution
from fleetplace.operators.skew import NO_SALTING, Salting
from fleetplace.runtime import materialize, create_small_df
from fleetplace.schemas import DEPLOYMENT_KEY, PLACEMENT_KEY


@dataclass
class LatencyTraining:
    """Training pipeline for the latency regressor, including the train/test split of placement records."""

    placement: DataFrame
    features: LatencyFeatures
    settings: TreeSettings = DEFAULT_SETTINGS

    def fit(self) -> Model:
        """Fit the scaler and the trees on the training split only."""
        return fit_latency_model(
            self._records.filter(~F.col("is_test")), self.features, self.settings
        )

    def run(self, store: ModelStore, data_fingerprint: str | None = None) -> DataFrame:
        """Fit the model, release it with its test metrics, and return predictions for all valid records."""
        model = self.fit()
        predictions_df = self._predictions(model)
        metrics = regression_metrics(
            predictions_df.filter("is_test"), LATENCY_LABEL
        ).first()
        store.release(LATENCY, model, metrics.asDict(), data_fingerprint)
        return predictions_df

    def evaluate(self, model: Model) -> DataFrame:
        """Return one row per test metric, including the baseline RMSE of predicting the training mean."""
        predictions_df = self._predictions(model)
        train_rows, mean = (
            predictions_df.filter(~F.col("is_test"))
            .agg(F.count("*"), F.avg(LATENCY_LABEL))
            .first()
        )
        test_df = predictions_df.filter("is_test").withColumn(
            "mean", F.lit(mean).cast("double")
        )
        test_metrics = regression_metrics(test_df, LATENCY_LABEL).first().asDict()
        test_metrics["baseline_rmse"] = (
            regression_metrics(test_df, LATENCY_LABEL, "mean").first().rmse
        )
        metrics = {
            "train_rows": train_rows,
            "test_rows": test_metrics.pop("num_rows"),
            **test_metrics,
        }
        return _metric_rows(predictions_df.sparkSession, {"all": metrics})

    def counted_predictions(self, model: Model) -> DataFrame:
        """Return each distinct valid record per split, with its ``prediction`` and its count in ``copies``."""
        return self._scored(self._records, model)

    def held_out_predictions(self, model: Model) -> DataFrame:
        """Return ``counted_predictions`` for the test split only."""
        return self._scored(self._records.filter("is_test"), model)

    def _scored(self, df: DataFrame, model: Model) -> DataFrame:
        """Predict once per deployment and instance count, which determine the features, and join back to ``df``."""
        join_keys = [*DEPLOYMENT_KEY, "instances"]
        df = fill_missing(df, ["instances"])
        valid_df = self.features.attach(
            df.dropDuplicates(join_keys), NO_SALTING
        ).filter(all_finite(LATENCY_FEATURES))
        predictions_df = materialize(
            model.predict(valid_df).select(*join_keys, "prediction")
        )
        scored_df = Salting.for_records(df).join(
            df, predictions_df, join_keys, "inner", nulls_match=True
        )
        return materialize(
            scored_df.select(
                *PLACEMENT_KEY, LATENCY_LABEL, "is_test", "prediction", "copies"
            )
        )

    def _predictions(self, model: Model) -> DataFrame:
        return explode_copies(self.counted_predictions(model))

    @cached_property
    def _records(self) -> DataFrame:
        labelled_df = self.placement.filter(is_finite(LATENCY_LABEL)).select(
            *PLACEMENT_KEY, "instances", LATENCY_LABEL
        )
        return materialize(split_with_counts(labelled_df, seed=self.settings.seed))


@dataclass
class StrategyTraining:
    """Training pipeline for the single- vs. multi-region classifier, including the catalog's train/test split."""

    services: DataFrame
    placement: DataFrame
    settings: TreeSettings = DEFAULT_SETTINGS

    def fit(self) -> Model:
        """Fit the scaler and the forest on the training split only."""
        return fit_strategy_model(
            self._examples.filter(~F.col("is_test")), self.settings
        )

    def run(self, store: ModelStore, data_fingerprint: str | None = None) -> DataFrame:
        """Fit the model, release it with its test metrics, and return predictions for all labelled services."""
        model = self.fit()
        scored_df = model.predict(self._examples).select(
            "service_id", "label", "label_kind", "is_test", "prediction"
        )
        store.release(STRATEGY, model, self._scores(scored_df), data_fingerprint)
        return scored_df

    def evaluate(self, model: Model) -> DataFrame:
        """Return one row per test metric and ``scope``, covering both overall and per-class metrics."""
        test_df = model.predict(self._examples.filter("is_test"))
        report = classification_report(test_df, names=("class_0", "class_1")).collect()
        train_rows = self._examples.filter(~F.col("is_test")).count()
        metrics = {
            "all": {
                "train_rows": train_rows,
                "test_rows": report[-1].support,
                "accuracy": report[-1].accuracy,
            }
        }
        for row in report:
            metrics[row.class_name] = {
                metric: row[metric]
                for metric in ("precision", "recall", "f1", "support")
            }
        return _metric_rows(test_df.sparkSession, metrics)

    @cached_property
    def _examples(self) -> DataFrame:
        labelled_df = build_strategy_training_set(self.services, self.placement)
        valid_df = feature_matrix(
            labelled_df, ["service_id", "label_kind"], STRATEGY_FEATURES, "label"
        )
        return materialize(
            stratified_split(valid_df, ["service_id"], seed=self.settings.seed)
        )

    def _scores(self, predictions_df: DataFrame) -> dict:
        label_kind = self._examples.first().label_kind
        class_names = CLASS_NAMES[label_kind]
        class_counts = class_distribution(self._examples, "label").collect()
        report = classification_report(
            predictions_df.filter("is_test"), names=class_names
        ).collect()
        return {
            "label_kind": label_kind,
            "class_distribution": {
                class_names[label]: count for label, count in class_counts
            },
            "test_report": [row.asDict() for row in report],
        }


def _metric_rows(
    spark: SparkSession, metrics_by_scope: dict[str, dict[str, float | None]]
) -> DataFrame:
    rows = [
        (scope, metric, value)
        for scope, metrics in metrics_by_scope.items()
        for metric, value in metrics.items()
    ]
    return create_small_df(spark, rows, "scope string, metric string, value double")
