"""Shapley explanations of latency predictions, as per-feature contributions in milliseconds."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetplace.functions.literals import name_array
from fleetplace.functions.numeric import all_not_null, rounded_latency
from fleetplace.ml.ensembles import ShapleyTables
from fleetplace.ml.models import Model
from fleetplace.runtime import spread
from fleetplace.schemas import DEPLOYMENT_KEY


def explain_predictions(
    df: DataFrame, model: Model, model_dir: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_cols``, ``feature_value`` and ``contribution_ms`` for each input row and ``feature``.

    The contributions are exact Shapley values and sum to the prediction minus ``base_ms``, the mean prediction on
    the training rows. No shuffle is needed, and the task closure size depends only on the size of the trees.
    """
    features = model.scaler.features
    tables = ShapleyTables(model.ensemble(df.sparkSession, model_dir))
    attributions = F.arrays_zip(
        name_array(features),
        F.array(*(F.col(name).cast("double") for name in features)),
        model.on_inputs(tables.contributions),
    )
    contributions_df = df.select(
        *passthrough_cols,
        F.inline_outer(attributions).alias(
            "feature", "feature_value", "contribution_ms"
        )
    )
    return contributions_df.withColumn("base_ms", F.lit(tables.base))


def feature_interactions(
    df: DataFrame, model: Model, model_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate exact Shapley interaction indices over all rows, per feature pair and ``by`` group.

    ``strength_ms`` is the mean absolute index; ``least_ms`` and ``greatest_ms`` are the minimum and maximum index.
    Pairs that never occur on the same tree path have an index of 0. Only partial aggregates are shuffled.
    """
    tables = ShapleyTables(model.ensemble(df.sparkSession, model_dir), team_size=2)
    pair_names = map(
        name_array, zip(*combinations(model.scaler.features, 2), strict=True)
    )
    pairs = F.inline_outer(
        F.arrays_zip(*pair_names, model.on_inputs(tables.contributions))
    )
    by_pair = df.select(*by, pairs.alias("feature1", "feature2", "index")).groupBy(
        *by, "feature1", "feature2"
    )
    return by_pair.agg(
        F.count("*").alias("num_rows"),
        F.avg(F.abs("index")).alias("strength_ms"),
        F.min("index").alias("least_ms"),
        F.max("index").alias("greatest_ms"),
    )


def explain_plan_changes(
    contributions_df: DataFrame, plans: DataFrame, baseline: str
) -> DataFrame:
    """Compute the ``change_ms`` in predicted latency from the ``baseline`` plan, per ``strategy`` and ``feature``.

    ``contributions_df`` is the result of ``explain_predictions`` for deployments. Each service is averaged over its
    distinct explained deployments, and is included only if it has at least one in both plans. A plan's changes sum to
    its ``total_change_ms``. ``main_reason_for`` counts the services for which the feature has the largest absolute
    change, with ties broken by feature name.
    """
    joined_df = spread(
        plans.select(*DEPLOYMENT_KEY, "strategy")
        .distinct()
        .join(contributions_df, DEPLOYMENT_KEY),
        "service_id",
    )
    is_baseline = F.col("strategy") == baseline
    abs_change = rounded_latency(F.abs("change_ms"))
    baseline_ms = F.max(F.when(is_baseline, F.col("mean_ms"))).over(
        Window.partitionBy("service_id", "feature")
    )
    rank = F.row_number().over(
        Window.partitionBy("service_id", "strategy").orderBy(
            abs_change.desc(), "feature"
        )
    )
    return (
        joined_df.groupBy("service_id", "strategy", "feature")
        .agg(F.avg("contribution_ms").alias("mean_ms"))
        .withColumn("change_ms", F.col("mean_ms") - baseline_ms)
        .filter(~is_baseline & all_not_null("change_ms"))
        .withColumn("is_main", (rank == 1) & (abs_change > 0))
        .groupBy("strategy", "feature")
        .agg(
            F.count("*").alias("num_services"),
            F.count_if("is_main").alias("main_reason_for"),
            F.avg("change_ms").alias("change_ms"),
        )
        .withColumn(
            "total_change_ms", F.sum("change_ms").over(Window.partitionBy("strategy"))
        )
    )
