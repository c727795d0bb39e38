"""Build and join spans: half-open intervals ``[start, end)`` of integer time steps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetplace.operators.skew import lookup_join
from fleetplace.runtime import materialize_all


def consecutive_spans(df: DataFrame, keys: Sequence[str], step: Column) -> DataFrame:
    """Merge consecutive integer steps into maximal spans for each combination of ``keys``."""
    # Gaps and islands: the step minus the row number is constant within a run of consecutive steps.
    run_id = F.col("step") - F.row_number().over(
        Window.partitionBy(*keys).orderBy("step")
    )
    return (
        df.select(*keys, step.cast("long").alias("step"))
        .distinct()
        .withColumn("run", run_id)
        .groupBy(*keys, "run")
        .agg(F.min("step").alias("start"), (F.max("step") + 1).alias("end"))
        .drop("run")
    )


def overlap_join(
    spans: DataFrame, other_spans: DataFrame, keys: Sequence[str], bin_size: int
) -> DataFrame:
    """Left join ``spans``, which must be distinct, to the overlapping ``other_spans`` with the same keys.

    Adds ``other_start``, ``other_end`` and the number of ``shared`` steps. Inputs must have no nulls or empty spans.
    Joining on the keys alone would produce a Cartesian product per key, so this uses a binned range join: both sides
    are exploded into the time bins they cover, and each pair is kept only in the bin where its overlap starts.
    ``bin_size`` should be close to the typical span length in steps.
    """

    def bin_index(step: Column) -> Column:
        return F.floor(step / bin_size)

    def explode_bins(df: DataFrame) -> DataFrame:
        bins = F.explode(
            F.sequence(bin_index(F.col("start")), bin_index(F.col("end") - 1))
        )
        return df.withColumn("bin", bins).withColumn("bin", F.struct(*keys, "bin"))

    left, right_bins = materialize_all(
        spans,
        explode_bins(other_spans).select(
            "bin", F.col("start").alias("other_start"), F.col("end").alias("other_end")
        ),
    )
    start = F.greatest("start", "other_start")
    end = F.least("end", "other_end")
    pairs = lookup_join(explode_bins(left), right_bins, "bin").filter(
        (start < end) & (bin_index(start) == F.col("bin.bin"))
    )
    return left.join(
        pairs.withColumn("shared", end - start).drop("bin"), left.columns, "left"
    ).fillna(0, "shared")
