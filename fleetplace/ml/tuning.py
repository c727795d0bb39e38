"""Tune the latency model's hyperparameters with group k-fold cross-validation on held-out services.

A random row-level split leaks deployments between the training and test sets, which rewards overfitting, so folds
are grouped by service. The history is read once and aggregated to one row per deployment and instance count. Boosting
is sequential, so staged predictions from the largest ensemble at each depth cover every tree count in a single fit.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.hashing import DEFAULT_SEED, random_key
from fleetplace.functions.literals import typed_literal
from fleetplace.functions.numeric import is_finite
from fleetplace.ml.datasets import LATENCY_LABEL, LatencyFeatures
from fleetplace.ml.models import (
    DEFAULT_SETTINGS,
    TreeSettings,
    fit_gbt_model,
    build_latency_examples,
)
from fleetplace.ml.store import TUNED_LATENCY, ModelStore
from fleetplace.operators.ordering import running_sums, with_sort_key
from fleetplace.runtime import (
    materialize,
    run_concurrently,
    create_scratch_folder,
    create_small_df,
    union_all,
)
from fleetplace.sources.tables import write_table

FOLD_SCORES = "fold_scores"
SETTING = ["max_depth", "num_trees"]

# Relative tolerance for treating errors as tied, to allow for floating-point summation order.
_TIE_TOLERANCE = 1e-12

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchGrid:
    """A grid of ``depths`` and ``tree_counts``, plus the number of ``folds``. Other settings come from ``base``."""

    depths: Sequence[int] = (3, 5)
    tree_counts: Sequence[int] = (50, 100)
    folds: int = 3
    base: TreeSettings = DEFAULT_SETTINGS


DEFAULT_SEARCH_GRID = SearchGrid()


def tune_latency_model(
    placement: DataFrame,
    features: LatencyFeatures,
    store: ModelStore,
    grid: SearchGrid = DEFAULT_SEARCH_GRID,
) -> DataFrame:
    """Cross-validate each setting, refit the best on all rows, and release it separately as ``TUNED_LATENCY``.

    Returns the ``rmse`` per service and setting, with the setting's ``cv_rmse`` over all rows. Ties for ``is_best``
    go to the fewest trees, then the smallest depth. Per-fold metrics are written to a table.
    """
    spark = placement.sparkSession
    records_df = placement.filter(is_finite(LATENCY_LABEL)).withColumn(
        "copies", F.lit(1)
    )
    examples_df = build_latency_examples(
        records_df, features, variance=F.var_pop(LATENCY_LABEL)
    )
    errors_df = materialize(
        cross_validate(
            with_folds(examples_df, "service_id", grid.folds, grid.base.seed), grid
        )
    )

    folds_df = errors_df.groupBy(*SETTING, "fold").agg(
        F.sum("num_rows").alias("num_rows"), _pooled_rmse().alias("rmse")
    )
    fold_metrics = sorted(write_table(folds_df, store.folder, FOLD_SCORES).collect())
    cv_results = (
        errors_df.groupBy(*SETTING).agg(_pooled_rmse().alias("cv_rmse")).collect()
    )
    min_rmse = min(row.cv_rmse for row in cv_results)
    tied = (row for row in cv_results if row.cv_rmse <= min_rmse * (1 + _TIE_TOLERANCE))
    best = min(tied, key=lambda row: (row.num_trees, row.max_depth))
    _log.info("The best of %d settings is %s.", len(cv_results), best.asDict())

    settings = replace(grid.base, depth=best.max_depth, trees=best.num_trees)
    metrics = {
        "settings": asdict(settings),
        "cv_rmse": best.cv_rmse,
        "folds": [row.asDict() for row in fold_metrics],
    }
    store.release(TUNED_LATENCY, fit_gbt_model(examples_df, settings), metrics)

    summary = [(*row, row == best) for row in cv_results]
    cv_df = F.broadcast(
        create_small_df(
            spark,
            summary,
            "max_depth int, num_trees int, cv_rmse double, is_best boolean",
        )
    )
    rmse = F.sqrt(F.col("squared_error") / F.col("num_rows")).alias("rmse")
    return errors_df.join(cv_df, SETTING).select(
        *SETTING, "service_id", "fold", "num_rows", rmse, "cv_rmse", "is_best"
    )


def with_folds(
    df: DataFrame,
    group_col: str,
    num_folds: int,
    seed: int = DEFAULT_SEED,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``fold``. Groups, including null, are assigned round-robin in random order to balance the folds.

    Folds are also stratified by any ``strata`` columns, such as a class label, which must be constant within a group.
    """
    group_hash = random_key(seed, "folds", group_col)
    groups_df = materialize(
        with_sort_key(
            df.select(group_col, *strata).distinct(), *strata, group_hash, group_col
        )
    )
    fold = ((F.col("place") - 1) % num_folds + 1).cast("int").alias("fold")
    assignments_df = running_sums(groups_df, {"place": F.lit(1)}).select(
        F.col(group_col).alias("dealt_to"), fold
    )
    return df.join(assignments_df, F.col(group_col).eqNullSafe(F.col("dealt_to"))).drop(
        "dealt_to"
    )


def cross_validate(df: DataFrame, grid: SearchGrid) -> DataFrame:
    """Return ``num_rows`` and the total out-of-fold ``squared_error`` per setting and service.

    Fits run concurrently because each is a long sequence of short jobs that would leave most of the cluster idle.
    """
    spark, df, tree_counts = (
        df.sparkSession,
        materialize(df),
        sorted(set(grid.tree_counts)),
    )
    folds = [fold for (fold,) in df.select("fold").distinct().collect()]
    if len(folds) < 2:
        raise ValueError(
            "Cross-validation needs two folds, and usable rows of two services."
        )

    def score_fold(fold: int, depth: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        folder = create_scratch_folder(spark)
        stages = [n - 1 for n in tree_counts]
        model = fit_gbt_model(
            df.filter(~is_held_out),
            replace(grid.base, depth=depth, trees=tree_counts[-1]),
        )
        model.save_trees(folder)
        ensemble = model.ensemble(spark, folder)
        staged = model.on_inputs(
            lambda inputs: ensemble.staged_predictions(inputs)[:, stages]
        )
        preds = F.inline_outer(
            F.arrays_zip(typed_literal(tree_counts, "array<int>"), staged)
        ).alias("num_trees", "prediction")
        return df.filter(is_held_out).select(
            "*", F.lit(depth).alias("max_depth"), preds
        )

    fit_jobs = (partial(score_fold, *args) for args in product(folds, set(grid.depths)))
    # Each example aggregates several records, whose MSE is the squared error of their mean plus their variance.
    squared_error = F.col("weight") * (
        (F.col("label") - F.col("prediction")) ** 2 + F.col("variance")
    )
    by_service = union_all(run_concurrently(spark, *fit_jobs)).groupBy(
        *SETTING, "service_id", "fold"
    )
    return by_service.agg(
        F.sum("weight").alias("num_rows"), F.sum(squared_error).alias("squared_error")
    )


def _pooled_rmse() -> Column:
    return F.sqrt(F.sum("squared_error") / F.sum("num_rows"))
