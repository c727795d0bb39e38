"""Latency prediction intervals using split conformal calibration within each region.

Given n errors on held-out rows, a new error is equally likely to take any rank among them. It is therefore at most the
ceil(level * (n + 1))-th smallest with probability at least ``level``, regardless of the model or error distribution.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.hashing import DEFAULT_SEED, random_fraction
from fleetplace.functions.numeric import all_not_null
from fleetplace.ml.datasets import LATENCY_LABEL
from fleetplace.ml.splits import split_copies
from fleetplace.operators.ordering import running_sums, with_sort_key
from fleetplace.operators.skew import lookup_join
from fleetplace.runtime import materialize
from fleetplace.schemas import PLACEMENT_KEY

DEFAULT_LEVEL = 0.9
MARGINS = "latency_margins"


def with_split_roles(weighted_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Replace ``is_test`` with a ``role`` of train, calibration or test, randomly splitting held-out rows 50/50."""
    random_value = random_fraction(seed, "calibration", *PLACEMENT_KEY, LATENCY_LABEL)
    split_df = split_copies(
        weighted_df.filter("is_test").drop("is_test"), 0.5, random_value
    )
    holdout_df = split_df.withColumn(
        "role", F.when(F.col("is_test"), "test").otherwise("calibration")
    )
    return (
        weighted_df.filter(~F.col("is_test"))
        .withColumn("role", F.lit("train"))
        .unionByName(holdout_df)
        .drop("is_test")
    )


def calibrate(
    weighted_df: DataFrame, level: float = DEFAULT_LEVEL, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``margin_ms`` for each ``region`` with enough ``calibration_rows``, weighting rows by ``copies``.

    The row with a null region holds the pooled margin over all rows. Ranks are exact, without sorting a whole region
    in a single task. Each ``by`` group is calibrated independently.
    """
    if not 0 < level < 1:
        raise ValueError("The level must lie between 0 and 1.")
    null_region = F.lit(None).cast("string").alias("region")
    scopes = F.array_distinct(
        F.array(F.struct(*by, "region"), F.struct(*by, null_region))
    )
    abs_error = F.abs(F.col(LATENCY_LABEL) - F.col("prediction")).alias("margin_ms")
    grouped = weighted_df.select(
        F.explode(scopes).alias("scope"), abs_error, "copies"
    ).groupBy("scope", "margin_ms")
    error_counts_df = materialize(
        with_sort_key(
            grouped.agg(F.sum("copies").alias("copies")), "scope", "margin_ms"
        )
    )
    scope_sizes_df = materialize(
        error_counts_df.groupBy("scope").agg(F.sum("copies").alias("calibration_rows"))
    )
    # Use Decimal: floating-point error can push the product just above an integer, making the rank off by one.
    rank = F.ceil(F.lit(Decimal(str(level))) * (F.col("calibration_rows") + 1))
    return (
        lookup_join(
            running_sums(error_counts_df, {"reached": F.col("copies")}, ["scope"]),
            scope_sizes_df,
            "scope",
        )
        .filter(rank.between(F.col("reached") - F.col("copies") + 1, F.col("reached")))
        .select("scope.*", F.lit(level).alias("level"), "calibration_rows", "margin_ms")
    )


def with_intervals(predictions_df: DataFrame, margins_df: DataFrame) -> DataFrame:
    """Add ``lower_ms`` and ``upper_ms`` using the stored margin for each row's region.

    Regions without a margin fall back to the pooled margin and are flagged with ``is_pooled``.
    """
    pooled_margin = (
        margins_df.filter(~all_not_null("region")).agg(F.max("margin_ms")).first()[0]
    )
    margin = F.coalesce("margin_ms", F.lit(pooled_margin))
    prediction = F.col("prediction")
    interval_cols = {
        "lower_ms": prediction - margin,
        "upper_ms": prediction + margin,
        "is_pooled": ~all_not_null("margin_ms"),
    }
    joined_df = lookup_join(
        predictions_df, margins_df.select("region", "margin_ms"), "region", "left"
    )
    return joined_df.withColumns(interval_cols).select(
        *predictions_df.columns, *interval_cols
    )
