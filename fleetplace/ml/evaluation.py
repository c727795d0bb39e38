"""Evaluation metrics and rule-based baselines to compare models against."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetplace.functions.numeric import (
    is_true,
    all_not_null,
    ratio_or_zero,
    has_variation,
)
from fleetplace.ml.datasets import CLASS_NAMES, LATENCY_LABEL
from fleetplace.operators.placements import daily_deployments
from fleetplace.schemas import DEPLOYMENT_KEY

_SCORES = ("precision", "recall", "f1")


def regression_metrics(
    df: DataFrame,
    label_col: str,
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``num_rows``, ``mse``, ``rmse``, ``mae`` and ``r2`` per group; ``r2`` is null for a constant label."""
    error = F.col(label_col) - F.col(prediction_col)
    mse = F.avg(error * error)
    return (
        df.filter(all_not_null(label_col, prediction_col))
        .groupBy(*by)
        .agg(
            F.count("*").alias("num_rows"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            F.when(
                has_variation(label_col), 1 - F.try_divide(mse, F.var_pop(label_col))
            ).alias("r2"),
        )
    )


def classification_report(
    df: DataFrame,
    label_col: str = "label",
    prediction_col: str = "prediction",
    names: Sequence[str] = CLASS_NAMES["multi_region"],
) -> DataFrame:
    """Compute precision, recall, F1 and support for classes 0, 1, ..., plus their macro and weighted averages.

    Every row also includes the overall ``accuracy``. Undefined ratios are reported as 0.
    """
    class_scores = [
        _class_scores(F.col(label_col) == index, F.col(prediction_col) == index)
        for index in range(len(names))
    ]
    support = sum(scores["support"] for scores in class_scores)
    macro_avg = {
        metric: sum(scores[metric] for scores in class_scores) / len(class_scores)
        for metric in _SCORES
    }
    weighted_avg = {
        metric: ratio_or_zero(
            sum(scores[metric] * scores["support"] for scores in class_scores), support
        )
        for metric in _SCORES
    }
    report = dict(zip(names, class_scores, strict=True))
    report |= {
        "macro_avg": macro_avg | {"support": support},
        "weighted_avg": weighted_avg | {"support": support},
    }
    report_rows = F.array(
        *(
            F.struct(
                F.lit(name).alias("class_name"),
                *(value.alias(metric) for metric, value in scores.items())
            )
            for name, scores in report.items()
        )
    )
    accuracy = ratio_or_zero(
        F.count_if(F.col(label_col) == F.col(prediction_col)), support
    )
    return df.agg(report_rows.alias("lines"), accuracy.alias("accuracy")).select(
        F.inline("lines"), "accuracy"
    )


def previous_day_baseline(placement: DataFrame) -> DataFrame:
    """Return each deployment's daily mean latency, with the previous calendar day's mean as its ``prediction``."""
    previous_day_window = (
        Window.partitionBy(*DEPLOYMENT_KEY)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-1, -1)
    )
    daily_df = daily_deployments(placement).filter(all_not_null(LATENCY_LABEL))
    return daily_df.select(
        *DEPLOYMENT_KEY,
        "day",
        LATENCY_LABEL,
        F.max(LATENCY_LABEL).over(previous_day_window).alias("prediction")
    )


def criticality_baseline(services: DataFrame) -> DataFrame:
    """Add a baseline ``prediction`` that a service is multi-region unless it is latency-critical."""
    return services.withColumn("prediction", (~is_true("latency_critical")).cast("int"))


def _class_scores(is_actual: Column, is_predicted: Column) -> dict[str, Column]:
    true_positives, support, predicted_positives = map(
        F.count_if, (is_actual & is_predicted, is_actual, is_predicted)
    )
    return {
        "precision": ratio_or_zero(true_positives, predicted_positives),
        "recall": ratio_or_zero(true_positives, support),
        "f1": ratio_or_zero(2 * true_positives, predicted_positives + support),
        "support": support,
    }
