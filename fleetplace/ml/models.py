"""Training, prediction, feature importances and persistence for the two tree models and their scalers."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplace.functions.calendar import day_of
from fleetplace.functions.hashing import DEFAULT_SEED
from fleetplace.functions.literals import typed_literal
from fleetplace.functions.numeric import null_to_zero, weighted_mean
from fleetplace.ml import ensembles
from fleetplace.ml.boosting import find_bin_edges, fit_boosted_trees
from fleetplace.ml.datasets import (
    LATENCY_FEATURES,
    LATENCY_LABEL,
    STRATEGY_FEATURES,
    LatencyFeatures,
    feature_matrix,
)
from fleetplace.ml.scaling import Scaler
from fleetplace.ml.splits import balanced_class_weights
from fleetplace.operators.skew import NO_SALTING
from fleetplace.runtime import materialize, create_small_df
from fleetplace.schemas import DEPLOYMENT_KEY
from fleetplace.sources.csv_files import write_csv
from fleetplace.sources.files import Folder

cloudpickle.register_pickle_by_value(ensembles)

IMPORTANCE_EXPORT = "importance"
IMPORTANCES_SCHEMA = "feature string, importance double"

_TREE_MODELS = {
    model_cls.__name__: model_cls
    for model_cls in (GBTRegressionModel, RandomForestClassificationModel)
}
# Training makes hundreds of passes. With fewer rows per task, scheduling and merge overhead dominates each pass.
_ROWS_PER_TASK = 50_000
# The equivalent target for boosting, whose tasks are vectorized.
_BOOSTED_ROWS_PER_TASK = 400_000


@dataclass(frozen=True)
class TreeSettings:
    """Tree ensemble hyperparameters. ``learning_rate`` applies only to boosting."""

    trees: int = 100
    depth: int = 5
    learning_rate: float = 0.1
    bins: int = 64
    seed: int = DEFAULT_SEED


DEFAULT_SETTINGS = TreeSettings()


@dataclass(frozen=True)
class Model:
    """A fitted tree ensemble and its feature scaler. No training label is later than ``cutoff_day``."""

    scaler: Scaler
    trees: GBTRegressionModel | RandomForestClassificationModel
    cutoff_day: date | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with finite features. Classifiers also add the ``probability`` of class 1."""
        scored_df = self.trees.transform(
            df.withColumn("features", _feature_vector(self.scaler))
        )
        if isinstance(self.trees, GBTRegressionModel):
            return scored_df.select(*df.columns, "prediction")
        probability = null_to_zero(F.get(vector_to_array(F.col("probability")), 1))
        return scored_df.select(
            *df.columns, probability.alias("probability")
        ).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))

    def on_inputs(self, batch_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
        """Apply ``batch_fn`` to each batch's scaled feature matrix in an Arrow UDF, returning one array per row."""

        @F.arrow_udf("array<double>")
        def apply(inputs: pa.Array) -> pa.Array:
            results = batch_fn(inputs.flatten().to_numpy().reshape(len(inputs), -1))
            return pa.ListArray.from_arrays(
                np.arange(len(inputs) + 1) * results.shape[1], results.reshape(-1)
            )

        return apply(F.array(*self.scaler.z_scores()))

    def save_trees(self, folder: str) -> None:
        """Save only the trees, which is all that ``ensemble`` needs."""
        self.trees.save(f"{folder}/trees")

    def ensemble(self, spark: SparkSession, folder: str) -> ensembles.Ensemble:
        """Load the boosted tree nodes saved in ``folder``, since MLlib's Python API does not expose them."""
        nodes_df = _read_saved_nodes(spark, folder).selectExpr(
            "treeID AS tree",
            "id",
            "prediction",
            "impurityStats[0] AS cover",
            "leftChild AS left",
            "rightChild AS right",
            "greatest(split.featureIndex, 0) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        )
        return ensembles.Ensemble.of(nodes_df.toArrow(), self.trees.treeWeights)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the trees, scaler and feature importance CSV. ``folder`` must not already contain a model."""
        self.save_trees(folder)
        self.scaler.save(spark, folder)
        gains = self.split_gains(spark, folder)
        importances = [
            (feature, gain / (sum(gains.values()) or 1.0))
            for feature, gain in gains.items()
        ]
        export_importances(
            create_small_df(spark, importances, IMPORTANCES_SCHEMA), folder
        )
        metadata = {
            "kind": type(self.trees).__name__,
            "cutoff_day": self.cutoff_day and self.cutoff_day.isoformat(),
        }
        Folder(spark, folder).write_json("model.json", metadata)

    def split_gains(self, spark: SparkSession, folder: str) -> dict[str, float]:
        """Return the split gain per feature. For boosted trees, this is the reduction in total squared training error.

        MLlib sums the raw gains of boosted trees. However, every tree after the first is fitted to twice the residual
        and applied with a small weight w, so it realizes only w - w ** 2 of its raw gain. The Python API does not
        expose per-node sample counts, so they are read from the trees saved in ``folder``.
        """
        if not isinstance(self.trees, GBTRegressionModel):
            return dict(
                zip(
                    self.scaler.features,
                    self.trees.featureImportances.toArray().tolist(),
                    strict=True,
                )
            )
        gain_factors = typed_literal(
            [1.0, *(w - w**2 for w in self.trees.treeWeights[1:])], "array<double>"
        )
        splits_df = _read_saved_nodes(spark, folder).filter("leftChild >= 0")
        effective_gain = (
            F.col("gain") * F.col("impurityStats")[0] * gain_factors[F.col("treeID")]
        )
        gains = dict(
            splits_df.groupBy("split.featureIndex").agg(F.sum(effective_gain)).collect()
        )
        return {
            feature: gains.get(index, 0.0)
            for index, feature in enumerate(self.scaler.features)
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Model":
        """Load the model saved in ``folder``."""
        metadata = Folder(spark, folder).read_json("model.json")
        cutoff_day = metadata.get("cutoff_day") and date.fromisoformat(
            metadata["cutoff_day"]
        )
        return cls(
            Scaler.load(spark, folder),
            _TREE_MODELS[metadata["kind"]].load(f"{folder}/trees"),
            cutoff_day,
        )


def export_importances(importances_df: DataFrame, folder: str) -> None:
    """Write feature importances in descending order to a single CSV file with a header."""
    sorted_df = importances_df.coalesce(1).sortWithinPartitions(
        F.desc("importance"), "feature"
    )
    write_csv(sorted_df, folder, IMPORTANCE_EXPORT)


def fit_latency_model(
    records_df: DataFrame,
    features: LatencyFeatures,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> Model:
    """Fit gradient-boosted trees to placement records with finite labels, weighted by ``copies``."""
    return fit_gbt_model(build_latency_examples(records_df, features), settings)


def build_latency_examples(
    records_df: DataFrame, features: LatencyFeatures, **extra_aggs: Column
) -> DataFrame:
    """Materialize one training example per deployment and instance count, including any ``extra_aggs``.

    A deployment has identical features on all days with the same instance count. Under squared loss, one row with
    the mean ``label`` and the record count as its ``weight`` yields the same splits as the individual records, so
    boosting makes its hundreds of passes over a table that does not grow with the length of the history.
    """
    aggs = {
        "weight": F.sum("copies"),
        "last_day": day_of(F.max("timestamp")),
        **extra_aggs,
    }
    label = weighted_mean(LATENCY_LABEL, "copies").alias("label")
    return materialize(
        records_df.groupBy(
            *DEPLOYMENT_KEY, null_to_zero("instances").alias("instances")
        )
        .agg(label, *(expr.alias(name) for name, expr in aggs.items()))
        .transform(features.attach, NO_SALTING)
        .transform(feature_matrix, [*DEPLOYMENT_KEY, *aggs], LATENCY_FEATURES, "label")
    )


def fit_gbt_model(df: DataFrame, settings: TreeSettings = DEFAULT_SETTINGS) -> Model:
    """Fit a scaler and gradient-boosted trees to the output of ``build_latency_examples``, or a subset of it."""
    scaler = Scaler.fit(df, LATENCY_FEATURES, copies="weight")
    keys = [*DEPLOYMENT_KEY, "instances"]
    columns = *scaler.z_scores(), "label", F.col("weight").cast("double")
    bin_edges = find_bin_edges(
        repartition_deterministically(df, keys).select(*columns),
        settings.bins,
        settings.seed,
    )
    train_df = repartition_deterministically(df, keys, _BOOSTED_ROWS_PER_TASK).select(
        *columns
    )
    # Each tree is fitted to twice the residual, so halve the step size to get the configured learning rate.
    trees = fit_boosted_trees(
        train_df, bin_edges, settings.trees, settings.depth, settings.learning_rate / 2
    )
    return Model(scaler, trees, df.agg(F.max("last_day")).first()[0])


def fit_strategy_model(
    services: DataFrame, settings: TreeSettings = DEFAULT_SETTINGS
) -> Model:
    """Fit a random forest to labelled services using balanced class weights."""
    examples_df = balanced_class_weights(services).withColumnRenamed(
        "class_weight", "weight"
    )
    forest = RandomForestClassifier(
        numTrees=settings.trees,
        featureSubsetStrategy=str(math.isqrt(len(STRATEGY_FEATURES))),
    )
    return _fit(
        forest,
        examples_df,
        ["service_id"],
        Scaler.fit(services, STRATEGY_FEATURES),
        settings,
    )


def repartition_deterministically(
    df: DataFrame, keys: list[str], rows_per_task: int = _ROWS_PER_TASK
) -> DataFrame:
    """Repartition and sort rows using only their unique keys.

    MLlib samples per partition, so this makes training reproducible on any cluster. The partition count scales
    with the row count, so the time per pass stays constant if the cluster scales with the data.
    """
    num_partitions = math.ceil(df.count() / rows_per_task)
    if not num_partitions:
        raise ValueError("There are no usable training rows.")
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def _fit(
    estimator: RandomForestClassifier,
    df: DataFrame,
    keys: list[str],
    scaler: Scaler,
    settings: TreeSettings,
) -> Model:
    train_df = repartition_deterministically(df, keys).select(
        _feature_vector(scaler).alias("features"), "label", "weight"
    )
    estimator.setParams(
        maxDepth=settings.depth,
        maxBins=settings.bins,
        seed=settings.seed,
        weightCol="weight",
    )
    # Copying drops the forest's training summary, which references the session and cannot be serialized to executors.
    return Model(scaler, estimator.fit(train_df).copy())


def _feature_vector(scaler: Scaler) -> Column:
    return array_to_vector(F.array(*scaler.z_scores()))


def _read_saved_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/trees/data").select("treeID", "nodeData.*")
