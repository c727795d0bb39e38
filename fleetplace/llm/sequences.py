"""Ordered per-group operations for skewed data, where one group may hold a large fraction of all rows."""

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, islice
from operator import add, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fleetplace.functions.numeric import null_to_zero, all_not_null
from fleetplace.operators.ordering import SORT_KEY, running_aggregates, with_sort_key
from fleetplace.operators.skew import lookup_join
from fleetplace.runtime import materialize

MAX_WINDOW_ROWS = 2**16

# Values are hashed in chunks of at most 2**8, which keeps a full Arrow batch of chunks small.
_CHUNK_BITS = 8
_DIGESTS_PER_BATCH = 2**12


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within their groups, with a ``group_size`` column.

    Groups in ``short`` use a window function. Groups in ``long``, if any, are sorted across many tasks and processed
    block by block. Both paths give the same result.
    """

    short: DataFrame
    long: DataFrame | None
    key: str
    window: WindowSpec

    @classmethod
    def of(cls, df: DataFrame, key: str, order_by: Sequence[str]) -> "Sequences":
        """Group by the non-null ``key`` and sort by ``order_by``, nulls first. Tied rows must be identical."""
        group_sizes = df.groupBy(key).agg(F.count("*").alias("group_size"))
        long_groups = materialize(
            group_sizes.where(F.col("group_size") > MAX_WINDOW_ROWS)
        )
        long_df = None
        if not long_groups.isEmpty():
            joined_df = lookup_join(df, long_groups, key, "left")
            long_df = materialize(
                with_sort_key(
                    joined_df.where(all_not_null("group_size")), key, *order_by
                )
            )
            df = joined_df.where(~all_not_null("group_size"))
        window = Window.partitionBy(key).orderBy(*order_by)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return cls(
            df.withColumn("group_size", F.count("*").over(full_window)),
            long_df,
            key,
            running_window,
        )

    def running(
        self,
        values: Mapping[str, Column],
        aggregate: Callable = F.sum,
        merge: Callable = add,
    ) -> "Sequences":
        """Add an inclusive running aggregate of each value. ``merge`` combines two partial results, with identity 0."""
        short_df = self.short.withColumns(
            {name: aggregate(value).over(self.window) for name, value in values.items()}
        )
        long_df = self.long and running_aggregates(
            self.long,
            values,
            [self.key],
            aggregate,
            lambda prefix_agg, block_agg: merge(null_to_zero(prefix_agg), block_agg),
        )
        return replace(self, short=short_df, long=long_df)

    @property
    def rows(self) -> DataFrame:
        """The rows of all groups."""
        return (
            self.short.unionByName(self.long.drop(SORT_KEY))
            if self.long
            else self.short
        )


def compute_group_digests(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``sha256`` of each group's values, sorted in ascending order and joined by commas.

    Sorting the values and concatenating them into chunks is distributed across tasks. Only hashing is sequential within
    a group, because partial hashes cannot be merged. It holds one batch of chunks in memory at a time.
    """
    joined_values = F.array_join(
        F.sort_array(F.collect_list(value_col)).cast("array<string>"), ","
    ).alias("listed")
    chunk_id = F.shiftright(SORT_KEY, _CHUNK_BITS).alias("chunk")
    chunks = (
        with_sort_key(df.select(*keys, value_col), *keys, value_col)
        .groupBy(*keys, chunk_id)
        .agg(joined_values)
    )
    output_schema = chunks.select(*keys, F.col("listed").alias("sha256")).schema
    arrow_schema = to_arrow_schema(output_schema)

    def hash_group(group_chunks: Iterator[dict]) -> dict:
        first_chunk = next(group_chunks)
        hasher = hashlib.sha256(first_chunk["listed"].encode())
        for chunk in group_chunks:
            hasher.update(f",{chunk['listed']}".encode())
        return first_chunk | {"sha256": hasher.hexdigest()}

    def hash_sorted_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            hash_group(group_chunks)
            for _, group_chunks in groupby(sorted_rows, itemgetter(*keys))
        )
        while output_rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        chunks.repartition(*keys)
        .sortWithinPartitions(*keys, "chunk")
        .mapInArrow(hash_sorted_groups, output_schema)
    )
