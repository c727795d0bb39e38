"""Detect change points in link latency and measure the size of each level shift.

Spark aggregates probes to one value per link and hour, so the size of each series is bounded by the history length
regardless of probe frequency. Each series is segmented at minimum penalized cost using PELT (Killick, Fearnhead and
Eckley, "Optimal detection of changepoints with a linear computational cost").
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetplace.functions.calendar import hour_start
from fleetplace.operators.network import is_valid_probe
from fleetplace.runtime import spread
from fleetplace.schemas import LINK_KEY

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_PENALTY = 0.5

# Absolute tolerance for treating costs as tied, to allow for floating-point rounding.
_TIE_TOLERANCE = 1e-9


def link_change_points(
    latency: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return each link's segments of stable latency, with ``level_ms`` and its ratio to the previous segment's level.

    Segmentation uses the log of the hourly mean, so changes are measured in relative terms on both fast and slow links.
    Hours without probes are skipped. A change point is added only if it cuts the squared error by over ``penalty``.
    """

    @F.arrow_udf("array<int>")
    def segment(batch: pa.Array) -> pa.Array:
        return pa.array(
            [assign_segments(series.values.to_numpy(), penalty) for series in batch],
            pa.list_(pa.int32()),
        )

    hourly_df = (
        latency.filter(is_valid_probe() & (F.col("latency_ms") > 0))
        .groupBy(*LINK_KEY, hour_start().alias("hour"))
        .agg(F.log(F.avg("latency_ms")).alias("value"))
    )
    sorted_series = F.sort_array(F.collect_list(F.struct("hour", "value"))).alias(
        "series"
    )
    segmented_hours = F.inline_outer(
        F.arrays_zip("series.hour", "series.value", segment("series.value"))
    )
    previous_level = F.lag("level_ms").over(
        Window.partitionBy(*LINK_KEY).orderBy("segment")
    )
    return (
        spread(hourly_df, *LINK_KEY)
        .groupBy(*LINK_KEY)
        .agg(sorted_series)
        .select(*LINK_KEY, segmented_hours.alias("hour", "value", "segment"))
        .groupBy(*LINK_KEY, "segment")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.count("*").alias("num_hours"),
            F.exp(F.avg("value")).alias("level_ms"),
        )
        .withColumn("change_ratio", F.col("level_ms") / previous_level)
    )


def assign_segments(values: np.ndarray, penalty: float) -> np.ndarray:
    """Return each value's 1-based segment ID, minimizing within-segment squared error plus ``penalty`` per segment.

    The series is solved backwards so that ties go to fewer segments, then to earlier change points. A candidate end
    that already costs more than splitting at the current start stays worse for every earlier start, so it is pruned.
    """
    centred = values - np.median(values)
    count = len(values)
    sums, sq_sums = (np.append(0, np.cumsum(centred**power)) for power in (1, 2))
    costs = np.zeros(count + 1)
    segment_counts = np.zeros(count + 1, int)
    next_start = np.zeros(count, int)
    ends = np.zeros(0, int)
    for start in reversed(range(count)):
        ends = np.append(start + 1, ends)
        end_costs = (
            costs[ends]
            + sq_sums[ends]
            - sq_sums[start]
            - (sums[ends] - sums[start]) ** 2 / (ends - start)
        )
        min_cost = end_costs.min()
        tied_ends = ends[end_costs <= min_cost + _TIE_TOLERANCE]
        next_start[start] = end = tied_ends[segment_counts[tied_ends].argmin()]
        costs[start], segment_counts[start] = (
            min_cost + penalty,
            segment_counts[end] + 1,
        )
        ends = ends[end_costs <= costs[start] + _TIE_TOLERANCE]
    is_start, start = np.zeros(count, bool), 0
    while start < count:
        is_start[start], start = True, next_start[start]
    return is_start.cumsum()
