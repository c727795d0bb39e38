"""Batch inference with the saved models: latency in untried regions, model-driven plans and strategy advice."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetplace.functions.numeric import is_finite, all_not_null
from fleetplace.ml.datasets import (
    LATENCY_LABEL,
    STRATEGY_FEATURES,
    LatencyFeatures,
    all_finite,
    multi_region_label,
)
from fleetplace.ml.models import Model
from fleetplace.operators.regions import cross_join_regions, filter_priced_regions
from fleetplace.operators.skew import NO_SALTING
from fleetplace.plans.rules import target_region_count
from fleetplace.runtime import broadcast_if_small, spread
from fleetplace.schemas import DEPLOYMENT_KEY

MODEL_STRATEGY = "model"
DEFAULT_SLACK_MS = 5.0


def score_candidate_placements(
    model: Model,
    features: LatencyFeatures,
    placement: DataFrame,
    regions: DataFrame,
    *extra_cols: str
) -> DataFrame:
    """Predict latency for every service and region, including observed latency and the features in ``extra_cols``."""
    service_instances = _with_mean_instances(
        features.services.select("service_id"), placement
    )
    candidates = cross_join_regions(
        spread(service_instances, "service_id"), regions.select("region")
    )
    observed = (
        placement.filter(is_finite(LATENCY_LABEL))
        .groupBy(*DEPLOYMENT_KEY)
        .agg(F.avg(LATENCY_LABEL).alias("observed_latency_ms"))
    )
    return _predict_latency(
        model, features, candidates.join(observed, DEPLOYMENT_KEY, "left"), *extra_cols
    )


def build_model_driven_plan(
    model: Model,
    features: LatencyFeatures,
    placement: DataFrame,
    latency: DataFrame,
    regions: DataFrame,
    slack_ms: float = DEFAULT_SLACK_MS,
) -> DataFrame:
    """Rank the priced, probed regions where each service has traffic and flag the top ones with ``is_chosen``.

    Regions within ``slack_ms`` of the service's lowest predicted latency are treated as tied and rank first,
    ordered by cost. The rest are ordered by predicted latency.
    """
    probed_regions = (
        latency.filter(is_finite("latency_ms"))
        .select(F.col("region1").alias("region"))
        .distinct()
    )
    eligible_regions = broadcast_if_small(
        filter_priced_regions(regions).join(probed_regions, "region", "semi")
    )
    with_traffic = features.traffic_stats.filter(all_not_null("avg_requests")).select(
        *DEPLOYMENT_KEY
    )
    candidates = _with_mean_instances(
        with_traffic.join(features.services, "service_id", "semi"), placement
    )

    window = Window.partitionBy("service_id")
    predicted = F.col("predicted_latency_ms")
    is_close = F.col("is_close")
    rank_window = window.orderBy(
        ~is_close,
        F.when(is_close, F.col("cost_per_request")).otherwise(predicted),
        "region",
    )
    return (
        _predict_latency(
            model,
            features,
            candidates.join(eligible_regions, "region"),
            "latency_critical",
        )
        .withColumn("is_close", predicted <= F.min(predicted).over(window) + slack_ms)
        .withColumn(
            "is_chosen", F.row_number().over(rank_window) <= target_region_count()
        )
        .select(
            *DEPLOYMENT_KEY, "cost_per_request", "predicted_latency_ms", "is_chosen"
        )
    )


def candidates_to_plan(candidates: DataFrame) -> DataFrame:
    """Convert the chosen candidates to the standard plan schema for export and scoring."""
    return candidates.filter("is_chosen").select(
        *DEPLOYMENT_KEY, F.lit(MODEL_STRATEGY).alias("strategy")
    )


def advise_service_strategy(
    model: Model, services: DataFrame, placement: DataFrame
) -> DataFrame:
    """Recommend an action for each service with complete features by comparing its predicted and actual strategy."""
    label = F.col("label")
    prediction = F.col("prediction")
    advice = (
        F.when(prediction == label, "keep")
        .when(prediction > label, "expand")
        .when(prediction < label, "consolidate")
        .when(prediction == 1, "start_multi")
        .otherwise("start_single")
    )
    eligible = services.filter(all_finite(STRATEGY_FEATURES)).join(
        multi_region_label(placement), "service_id", "left"
    )
    return model.predict(eligible).select(
        "service_id", label, "probability", prediction, advice.alias("advice")
    )


def _with_mean_instances(df: DataFrame, placement: DataFrame) -> DataFrame:
    """Add each service's historical mean ``instances``, rounded up and defaulting to 1."""
    mean_instances = placement.groupBy("service_id").agg(
        F.ceil(F.avg("instances")).alias("instances")
    )
    return df.join(mean_instances, "service_id", "left").fillna(1, "instances")


def _predict_latency(
    model: Model, features: LatencyFeatures, candidates: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add ``predicted_latency_ms``. Drop services without a CPU quota, as they are outside the training distribution."""
    scored = model.predict(
        features.attach(candidates, NO_SALTING).filter(is_finite("cpu_cores"))
    )
    return scored.select(
        *candidates.columns,
        *extra_cols,
        F.col("prediction").alias("predicted_latency_ms")
    )
