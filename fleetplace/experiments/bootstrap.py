"""Poisson bootstrap confidence intervals with a resampling cost independent of the number of services.

Uses two techniques from Chamandy et al., "Estimating Uncertainty for Massive Data Streams" (2012).
Services are hashed into buckets that are resampled as units, which preserves the distribution of the mean.
Each bucket gets an independent Poisson weight per resample, so tasks need no coordination.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.hashing import DEFAULT_SEED, random_fraction, random_key
from fleetplace.runtime import materialize, spread

# CDF of the Poisson distribution with mean 1. A weight above 12 occurs about once in ten billion draws.
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(13))
)


def bootstrap_mean_gain(
    gains: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 1000,
    num_buckets: int = 1024,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each plan's exact mean ``gain_ms`` across services and its percentile bootstrap confidence interval."""
    bucket_stats = materialize(
        gains.groupBy(
            "strategy",
            F.pmod(
                random_key(seed, "bootstrap group", "service_id"), num_buckets
            ).alias("group"),
        ).agg(
            F.count("*").alias("size"),
            F.sum("gain_ms").alias("gained"),
            F.min("gain_ms").alias("least"),
            F.max("gain_ms").alias("greatest"),
        )
    )
    observed = bucket_stats.groupBy("strategy").agg(
        F.sum("size").alias("num_services"),
        (F.sum("gained") / F.sum("size")).alias("mean_gain_ms"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    )
    tail_prob = (1 - confidence) / 2
    weight = F.col("weight")
    intervals = (
        spread(bucket_stats, "strategy", "group")
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(num_resamples))))
        .withColumn(
            "draw", random_fraction(seed, "bootstrap weight", "group", "resample")
        )
        .withColumn("weight", _poisson_weight(F.col("draw")))
        .groupBy("strategy", "resample")
        .agg(
            F.try_divide(
                F.sum(weight * F.col("gained")), F.sum(weight * F.col("size"))
            ).alias("mean")
        )
        .groupBy("strategy")
        .agg(F.percentile("mean", [tail_prob, 1 - tail_prob]).alias("ends"))
    )
    # Clamp the bounds to the observed range, since floating-point error can push the mean of equal gains outside it.
    ci_low, ci_high = (
        F.least(F.greatest(F.col("ends")[index], "least"), "greatest")
        for index in (0, 1)
    )
    return observed.join(intervals, "strategy").select(
        "strategy",
        "num_services",
        "mean_gain_ms",
        ci_low.alias("ci_low_ms"),
        ci_high.alias("ci_high_ms"),
    )


def _poisson_weight(uniform_draw: Column) -> Column:
    """Convert a uniform draw to a Poisson(1) count using inverse transform sampling."""
    counts = (
        F.when(uniform_draw < cumulative_prob, count)
        for count, cumulative_prob in enumerate(_POISSON_CDF)
    )
    return F.coalesce(*counts, F.lit(len(_POISSON_CDF)))
