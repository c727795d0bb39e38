"""Exact ranks, running totals and medians of groups too large for one task.

A window function shuffles an entire group to one task. To avoid that, each row has a *sort key*, a long that
increases in sort order, whose high bits split a group into *blocks*. One small window runs over the block totals
and another within each block, so no window partition holds more than one block's rows or one row per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetplace.functions.numeric import null_to_zero
from fleetplace.runtime import broadcast_if_small, materialize

SORT_KEY = "sort_key"
# Keys from ``with_sort_key`` are consecutive within a partition, so a block has at most 2**18 rows.
SORTED_BLOCK_BITS = 18
# Hashed keys are uniformly distributed over 64 bits, giving 2**14 blocks of roughly equal size.
HASHED_BLOCK_BITS = 50


def with_sort_key(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a sort key using a distributed range sort. ``order_by`` must define a total order with no ties.

    Gaps between keys depend on the sampled range boundaries. Materialize the result before reusing it.
    """
    return rows.orderBy(*order_by).withColumn(SORT_KEY, F.monotonically_increasing_id())


def running_sums(
    rows: DataFrame, amounts: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add a per-group running sum column for each entry in ``amounts``, including the current row."""
    return running_aggregates(
        rows,
        amounts,
        by,
        F.sum,
        lambda offset, local_sum: null_to_zero(offset) + local_sum,
    )


def running_minima(
    rows: DataFrame, values: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add a per-group running minimum column for each entry in ``values``, including the current row."""
    return running_aggregates(rows, values, by, F.min, F.least)


def running_aggregates(
    rows: DataFrame,
    values: Mapping[str, Column],
    by: Sequence[str],
    aggregate: Callable,
    combine: Callable,
) -> DataFrame:
    """Add a per-group running aggregate column for each entry in ``values``. ``aggregate`` must be associative.

    ``combine`` merges the aggregate of the preceding blocks (null for the first block) with the within-block result.
    """
    block_rows = _with_block(rows, SORTED_BLOCK_BITS)
    block_key = [*by, "_block"]
    preceding_blocks = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_block = (
        Window.partitionBy(*block_key)
        .orderBy(SORT_KEY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_aggregates = (
        block_rows.groupBy(*block_key)
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            *block_key,
            *(
                aggregate(name).over(preceding_blocks).alias(f"_before_{name}")
                for name in values
            ),
        )
    )
    running_cols = [
        combine(F.col(f"_before_{name}"), aggregate(value).over(within_block)).alias(
            name
        )
        for name, value in values.items()
    ]
    return block_rows.join(prefix_aggregates, block_key).select(
        *rows.columns, *running_cols
    )


def nth_sort_key(
    rows: DataFrame, by: str, position: Column, block_bits: int = SORTED_BLOCK_BITS
) -> DataFrame:
    """Return the sort key at the 1-based ``position`` in each group, along with ``group_size``.

    ``position`` may reference ``group_size``. Groups where it is out of range are omitted. Only the block
    containing the position is sorted.
    """
    block_rows = _with_block(rows.select(by, SORT_KEY), block_bits)
    group_window = Window.partitionBy(by)
    block_offset = F.sum("block_size").over(group_window.orderBy("_block")) - F.col(
        "block_size"
    )
    target_block = (
        block_rows.groupBy(by, "_block")
        .agg(F.count("*").alias("block_size"))
        .withColumn("group_size", F.sum("block_size").over(group_window))
        .withColumn("wanted", position - block_offset)
        .filter(F.col("wanted").between(1, F.col("block_size")))
    )
    return (
        block_rows.join(broadcast_if_small(target_block), [by, "_block"])
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(by, "_block").orderBy(SORT_KEY)),
        )
        .filter(F.col("place") == F.col("wanted"))
        .select(by, SORT_KEY, "group_size")
    )


def exact_median(rows: DataFrame, column: str) -> DataFrame:
    """Return one row with the ``median`` of a column's non-null values, averaging the middle two for an even count."""
    counts = rows.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("copies")
    )
    counts = materialize(
        with_sort_key(counts.filter(F.col("value").isNotNull()), "value")
    )
    midpoint = counts.agg(F.sum("copies") / 2).scalar()
    return (
        running_sums(counts, {"reached": F.col("copies")})
        .filter(midpoint.between(F.col("reached") - F.col("copies"), F.col("reached")))
        .agg(F.avg("value").alias("median"))
    )


def _with_block(rows: DataFrame, block_bits: int) -> DataFrame:
    return rows.withColumn("_block", F.shiftright(SORT_KEY, block_bits))
