"""Tune the strategy classifier's tree depth with stratified cross-validation.

A single split holds out a fifth of the catalog, which leaves few minority-class services, and accuracy overrates a
model that always predicts the majority class. Instead, every service gets one out-of-fold score, and the settings are
compared by the ROC AUC of those scores.
"""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplace.ml.datasets import (
    STRATEGY_FEATURES,
    feature_matrix,
    build_strategy_training_set,
)
from fleetplace.ml.models import DEFAULT_SETTINGS, TreeSettings, fit_strategy_model
from fleetplace.ml.roc import roc_curve, roc_summary
from fleetplace.ml.store import TUNED_STRATEGY, ModelStore
from fleetplace.ml.tuning import DEFAULT_SEARCH_GRID, with_folds
from fleetplace.runtime import materialize, run_concurrently, create_small_df, union_all
from fleetplace.sources.tables import write_table

DEFAULT_DEPTHS = (3, 5, 8)
ROC_CURVES = "roc_curves"


def tune_strategy_model(
    services: DataFrame,
    placement: DataFrame,
    store: ModelStore,
    depths: Sequence[int] = DEFAULT_DEPTHS,
    folds: int = DEFAULT_SEARCH_GRID.folds,
    base_settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cross-validate each depth, refit the best on all services, and release it separately as ``TUNED_STRATEGY``.

    Returns the ``probability`` per valid service and ``max_depth``, joined with that depth's ``roc_summary``. Ties
    for ``is_best`` go to the smallest depth. The ROC curves are written to a table.
    """
    spark = services.sparkSession
    labelled_df = build_strategy_training_set(services, placement)
    valid_df = feature_matrix(
        labelled_df, ["service_id", "label_kind"], STRATEGY_FEATURES, "label"
    )
    examples_df = materialize(
        with_folds(
            valid_df, "service_id", max(folds, 1), base_settings.seed, strata=["label"]
        )
    )
    folds_per_class = [
        fold_ids
        for _, fold_ids in examples_df.groupBy("label")
        .agg(F.collect_set("fold"))
        .collect()
    ]
    if sum(len(fold_ids) > 1 for fold_ids in folds_per_class) < 2:
        raise ValueError(
            "Cross-validation needs two folds, and two usable services of each class."
        )

    def score_fold(depth: int, fold: int) -> DataFrame:
        model = fit_strategy_model(
            examples_df.filter(F.col("fold") != fold),
            replace(base_settings, depth=depth),
        )
        predictions_df = model.predict(examples_df.filter(F.col("fold") == fold))
        return predictions_df.select(
            F.lit(depth).alias("max_depth"),
            "service_id",
            "fold",
            "label",
            "probability",
        )

    fit_args = product(sorted(set(depths)), set().union(*folds_per_class))
    scores_df = materialize(
        union_all(
            run_concurrently(spark, *(partial(score_fold, *args) for args in fit_args))
        )
    )
    summary_df = roc_summary(
        write_table(roc_curve(scores_df, ["max_depth"]), store.folder, ROC_CURVES),
        ["max_depth"],
    )
    depth_metrics = sorted(summary_df.collect())
    best = max(depth_metrics, key=lambda row: round(row.auc, 12))

    settings = replace(base_settings, depth=best.max_depth)
    metadata = {
        "settings": asdict(settings),
        "label_kind": examples_df.first().label_kind,
    }
    metadata["depths"] = [row.asDict() for row in depth_metrics]
    store.release(TUNED_STRATEGY, fit_strategy_model(examples_df, settings), metadata)

    results_df = scores_df.join(
        F.broadcast(create_small_df(spark, depth_metrics, summary_df.schema)),
        "max_depth",
    )
    return results_df.withColumn("is_best", F.col("max_depth") == best.max_depth)
