"""Exact ROC curves and AUC for threshold-independent classifier evaluation.

Rows are counted per score, followed by a distributed sort. Scores are not binned, and no curve needs a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.numeric import is_finite
from fleetplace.operators.ordering import SORT_KEY, running_sums, with_sort_key
from fleetplace.runtime import broadcast_if_small, materialize


def roc_curve(
    df: DataFrame, keys: Sequence[str], label: str = "label", score: str = "probability"
) -> DataFrame:
    """Compute the true and false positive rates per group, using each distinct score as an inclusive ``threshold``.

    ``positives`` and ``negatives`` count the rows with exactly that score. Rows with a null group key, a non-finite
    score or a label other than 0 or 1 are excluded. A rate is null if the group has no rows of the relevant class.
    """
    counts_df = (
        df.filter(is_finite(score) & F.col(label).isin(0, 1))
        .groupBy(*keys, F.col(score).alias("threshold"))
        .agg(
            F.count_if(F.col(label) == 1).alias("positives"),
            F.count_if(F.col(label) == 0).alias("negatives"),
        )
    )
    ordered_df = materialize(with_sort_key(counts_df, *keys, F.desc("threshold")))
    rate_to_count = {
        "true_positive_rate": "positives",
        "false_positive_rate": "negatives",
    }
    totals_df = ordered_df.groupBy(*keys).agg(
        *(F.sum(count).alias(f"all_{count}") for count in rate_to_count.values())
    )
    cumulative_df = running_sums(
        ordered_df, {rate: F.col(count) for rate, count in rate_to_count.items()}, keys
    )
    rates = (
        F.try_divide(rate, f"all_{count}").alias(rate)
        for rate, count in rate_to_count.items()
    )
    return cumulative_df.join(broadcast_if_small(totals_df), list(keys)).select(
        *ordered_df.drop(SORT_KEY).columns, *rates
    )


def roc_summary(curve_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each curve's ``auc``, maximum ``balanced_accuracy`` and matching ``best_threshold`` (highest if tied).

    AUC is the probability that a positive row scores higher than a negative one, with ties counting as half.
    """
    tpr = F.col("true_positive_rate")
    fpr = F.col("false_positive_rate")
    tie_correction = F.try_divide(
        F.sum(F.col("positives").cast("double") * F.col("negatives")),
        F.sum("positives"),
    )
    # Round so that floating-point error does not break ties between equal accuracies.
    accuracy = F.round((tpr + 1 - fpr) / 2, 12)
    best = F.max(
        F.when(accuracy.isNotNull(), F.struct(accuracy.alias("accuracy"), "threshold"))
    )
    return curve_df.groupBy(*keys).agg(
        F.try_divide(
            F.sum(tpr * F.col("negatives")) - tie_correction / 2, F.sum("negatives")
        ).alias("auc"),
        best["threshold"].alias("best_threshold"),
        best["accuracy"].alias("balanced_accuracy"),
    )
