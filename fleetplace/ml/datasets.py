"""Features and labels for the latency and strategy models."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.numeric import is_finite, is_true, all_not_null
from fleetplace.operators.features import (
    outbound_latency,
    regions_per_service,
    traffic_features,
    conditional_traffic_features,
)
from fleetplace.operators.ordering import exact_median
from fleetplace.operators.skew import Salting
from fleetplace.runtime import broadcast_if_small, materialize, materialize_all
from fleetplace.schemas import DEPLOYMENT_KEY

# Feature columns, in the order each model expects.
LATENCY_FEATURES = [
    "memory_mb",
    "cpu_cores",
    "dependencies",
    "avg_requests",
    "std_requests",
    "max_requests",
    "cv_requests",
    "avg_outbound_latency",
    "instances",
]
STRATEGY_FEATURES = [
    "memory_mb",
    "cpu_cores",
    "latency_critical",
    "traffic_volume_rps",
    "dependencies",
]
LATENCY_LABEL = "avg_latency_ms"

# Names of classes 0 and 1 for each ``label_kind``.
CLASS_NAMES = {
    "multi_region": ("single_region", "multi_region"),
    "high_traffic": ("low_traffic", "high_traffic"),
}

_SERVICE_DETAILS = ["memory_mb", "cpu_cores", "latency_critical", "dependencies"]
_TRAFFIC_DETAILS = [
    "avg_requests",
    "std_requests",
    "max_requests",
    "num_hours",
    "cv_requests",
]


def fill_missing(
    rows: DataFrame, columns: Sequence[str], value: float = 0
) -> DataFrame:
    """Fill null and NaN numbers in ``columns`` with ``value``, and null booleans with false. Infinities are kept."""
    return rows.fillna(value, list(columns)).fillna(False, list(columns))


def all_finite(columns: Sequence[str]) -> Column:
    """Return true where every column holds a finite number or a boolean."""
    return reduce(and_, map(is_finite, columns))


def feature_matrix(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str], label: str
) -> DataFrame:
    """Select the keys, features and label from rows whose features and label are all finite."""
    return rows.filter(all_finite([*features, label])).select(*keys, *features, label)


@dataclass(frozen=True)
class LatencyFeatures:
    """Deployment features derived from the service catalog, traffic and regional network latency.

    Training and scoring both attach features through this object to prevent training-serving skew. Traffic and
    probes are aggregated over the full history, unless ``by`` specifies additional grouping and join keys.
    """

    services: DataFrame
    traffic_stats: DataFrame
    outbound: DataFrame
    by: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        services: DataFrame,
        traffic: DataFrame,
        latency: DataFrame,
        by: Sequence[str] = (),
    ) -> "LatencyFeatures":
        """Build the features from the base tables."""
        return cls(
            services, traffic_features(traffic, by), outbound_latency(latency, by), by
        )

    @classmethod
    def within(
        cls,
        services: DataFrame,
        traffic: DataFrame,
        latency: DataFrame,
        conditions: Sequence[Column],
    ) -> list["LatencyFeatures"]:
        """Materialize features from the traffic and probes matching each condition, scanning traffic only once."""
        named_conditions = {
            f"part_{i}": condition for i, condition in enumerate(conditions)
        }
        probes = (
            outbound_latency(latency.filter(condition)) for condition in conditions
        )
        stats, *outbound_dfs = materialize_all(
            conditional_traffic_features(traffic, named_conditions), *probes
        )
        return [
            cls(
                services,
                stats.filter(all_not_null(name)).select(*DEPLOYMENT_KEY, f"{name}.*"),
                outbound_df,
            )
            for name, outbound_df in zip(named_conditions, outbound_dfs, strict=True)
        ]

    def stored(self) -> "LatencyFeatures":
        """Return a materialized copy of the features for reuse across joins."""
        return LatencyFeatures(
            self.services, *materialize_all(self.traffic_stats, self.outbound), self.by
        )

    def attach(
        self, deployments: DataFrame, salting: Salting | None = None
    ) -> DataFrame:
        """Join the features to rows with a service, region and ``instances``, filling missing values with 0.

        If ``salting`` is omitted, skewed service keys are detected from the input.
        """
        salting = salting or Salting.for_records(deployments)
        feature_cols = [*_SERVICE_DETAILS, *_TRAFFIC_DETAILS, "avg_outbound_latency"]
        return (
            salting.join(deployments, self.traffic_stats, [*DEPLOYMENT_KEY, *self.by])
            .transform(
                salting.join,
                self.services.select("service_id", *_SERVICE_DETAILS),
                ["service_id"],
            )
            .join(broadcast_if_small(self.outbound), ["region", *self.by], "left")
            .select(*deployments.columns, *feature_cols)
            .transform(fill_missing, ["instances", *feature_cols])
        )


def build_latency_training_set(
    placement: DataFrame, features: LatencyFeatures
) -> DataFrame:
    """Join features to every placement record, filling missing measurements with 0."""
    return fill_missing(features.attach(placement), [LATENCY_LABEL, "error_rate"])


def multi_region_label(placement: DataFrame) -> DataFrame:
    """Return each placed service's all-time ``num_regions``, with ``label`` 1 if it is greater than one."""
    return regions_per_service(placement).withColumn(
        "label", (F.col("num_regions") > 1).cast("int")
    )


def high_traffic_label(services: DataFrame) -> DataFrame:
    """Add the catalog's exact ``median_rps``, and ``label`` 1 where a service's request rate exceeds it."""
    return services.withColumn(
        "median_rps", exact_median(services, "traffic_volume_rps").scalar()
    ).withColumn(
        "label", is_true(F.col("traffic_volume_rps") > F.col("median_rps")).cast("int")
    )


def build_strategy_training_set(services: DataFrame, placement: DataFrame) -> DataFrame:
    """Return every service with its features and multi-region label, which is null if it was never placed.

    If the history lacks the two classes a classifier needs, fall back to the high-traffic label and record that in
    ``label_kind``. The fallback label is a threshold on one of the features, so expect a perfect score.
    """
    labelled = materialize(
        services.select("service_id", *STRATEGY_FEATURES).join(
            multi_region_label(placement), "service_id", "left"
        )
    )
    if labelled.filter(all_not_null("label")).select("label").distinct().count() > 1:
        return labelled.withColumn("label_kind", F.lit("multi_region"))
    return (
        high_traffic_label(labelled)
        .drop("median_rps")
        .withColumn("label_kind", F.lit("high_traffic"))
    )


def label_placed_services(services: DataFrame, placement: DataFrame) -> DataFrame:
    """Return the catalog services that have placement records, with their multi-region ``label``."""
    return services.join(multi_region_label(placement), "service_id")
