"""Time-series cross-validation to measure how fast the latency model degrades and how often it needs retraining.

The model is trained as of each weekly cutoff and evaluated on every following week. Labels, traffic and probes after
the cutoff are withheld to prevent leakage. Placement history is aggregated once by deployment, instance count and
week, which is sufficient for exact fits and metrics. Traffic features for all cutoffs are computed in a single pass.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.calendar import DAYS_PER_WEEK, day_of, timestamp_ntz_literal
from fleetplace.functions.numeric import is_finite, all_not_null, weighted_mean
from fleetplace.ml.datasets import (
    LATENCY_FEATURES,
    LATENCY_LABEL,
    LatencyFeatures,
    all_finite,
)
from fleetplace.ml.models import (
    DEFAULT_SETTINGS,
    TreeSettings,
    fit_gbt_model,
    build_latency_examples,
)
from fleetplace.operators.skew import NO_SALTING
from fleetplace.runtime import materialize, run_concurrently, create_small_df, union_all
from fleetplace.schemas import DEPLOYMENT_KEY

DEFAULT_CUTOFFS = 3

_SCHEMA = (
    "cutoff_day date, weeks_ahead int, is_new boolean, num_rows bigint, "
    "rmse double, bias_ms double, baseline_rmse double"
)


def backtest_latency_model(
    placement: DataFrame,
    services: DataFrame,
    traffic: DataFrame,
    latency: DataFrame,
    cutoffs: int = DEFAULT_CUTOFFS,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return error metrics by ``cutoff_day``, ``weeks_ahead`` and whether the deployment ``is_new`` since the cutoff.

    Cutoffs are whole weeks before the last day with a finite label; those without training data produce no rows.
    ``bias_ms`` is the mean of prediction minus label. The baseline is the deployment's historical mean latency, or the
    fleet-wide mean if the deployment is new or has a null service or region. Records are not deduplicated.
    """
    spark = placement.sparkSession
    records = placement.filter(all_not_null("timestamp") & is_finite(LATENCY_LABEL))
    empty_df = create_small_df(spark, [], _SCHEMA)
    last_day = records.agg(day_of(F.max("timestamp"))).first()[0]
    if last_day is None or cutoffs < 1:
        return empty_df
    weekly = materialize(_aggregate_weekly_labels(records, last_day))
    cutoff_days = [
        last_day - timedelta(weeks=weeks_ago) for weeks_ago in range(1, cutoffs + 1)
    ]
    train_filters = [
        F.col("timestamp") < timestamp_ntz_literal(cutoff + timedelta(days=1))
        for cutoff in cutoff_days
    ]

    def evaluate_fold(
        weeks_ago: int, cutoff: date, is_train: Column, features: LatencyFeatures
    ) -> DataFrame:
        train_df = build_latency_examples(weekly.filter(is_train), features)
        if train_df.isEmpty():
            return empty_df
        train_mean = weighted_mean("label", "weight").alias("so_far")
        baseline = F.coalesce("so_far", F.lit(train_df.agg(train_mean).first()[0]))
        holdout = weekly.filter(~is_train).join(
            train_df.groupBy(*DEPLOYMENT_KEY).agg(train_mean), DEPLOYMENT_KEY, "left"
        )
        test_df = features.attach(holdout, NO_SALTING).filter(
            all_finite(LATENCY_FEATURES)
        )
        horizon = (weeks_ago - F.col("weeks_back")).cast("int")
        prediction = F.col("prediction")
        bias = weighted_mean(prediction - F.col(LATENCY_LABEL), "copies")
        groups = (
            fit_gbt_model(train_df, settings)
            .predict(test_df)
            .groupBy(F.lit(cutoff), horizon, ~all_not_null("so_far"))
        )
        return groups.agg(
            F.sum("copies"), _rmse(prediction), bias, _rmse(baseline)
        ).toDF(*empty_df.columns)

    folds = zip(
        cutoff_days,
        train_filters,
        LatencyFeatures.within(services, traffic, latency, train_filters),
        strict=True,
    )
    return union_all(
        run_concurrently(
            spark,
            *(partial(evaluate_fold, i, *fold) for i, fold in enumerate(folds, 1))
        )
    )


def _aggregate_weekly_labels(records: DataFrame, last_day: date) -> DataFrame:
    weeks_back = F.floor(F.datediff(F.lit(last_day), day_of()) / DAYS_PER_WEEK).alias(
        "weeks_back"
    )
    return records.groupBy(*DEPLOYMENT_KEY, "instances", weeks_back).agg(
        F.count("*").alias("copies"),
        F.var_pop(LATENCY_LABEL).alias("variance"),
        F.avg(LATENCY_LABEL).alias(LATENCY_LABEL),
        F.max("timestamp").alias("timestamp"),
    )


def _rmse(prediction: Column) -> Column:
    """Compute record-level RMSE from weekly aggregates, using the squared error of the mean plus the variance."""
    return F.sqrt(
        weighted_mean(
            (F.col(LATENCY_LABEL) - prediction) ** 2 + F.col("variance"), "copies"
        )
    )
