"""Skew-aware joins for raw records, where one key, such as a service, may account for a large share of rows.

Only jobs that keep every record need these helpers; most aggregate before joining. Adaptive query execution
does not help here: it cannot split a skewed partition when the other side is an aggregate that is
already partitioned by the join keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.runtime import MAX_BROADCAST_ROWS, parallelism, create_small_df

# Keys with fewer rows than this are not worth salting, regardless of their share of the table.
_MIN_ROWS_PER_SALT = 10_000
# Use several salt buckets per task so that the load evens out when they are hash partitioned.
_SALTS_PER_TASK = 4
# Number of ID-only rows that take the same space as one regular row in a broadcast.
_IDS_PER_ROW = 20


@dataclass(frozen=True)
class Salting:
    """The hot values of a table's ``key`` column and the number of salt buckets for each."""

    hot_keys: DataFrame | None = None
    key: str = "service_id"

    @classmethod
    def for_records(cls, df: DataFrame, key: str = "service_id") -> "Salting":
        """Detect hot keys, including null, whose row count exceeds the target size of a salt bucket."""
        return cls.for_counts(df.groupBy(key).count(), df.count())

    @classmethod
    def for_counts(
        cls, counts: DataFrame, total_rows: int, min_rows: int | None = None
    ) -> "Salting":
        """Detect hot keys from a table of keys and their ``count``. Keys with at most ``min_rows`` are never salted.

        There are fewer hot keys than ``_SALTS_PER_TASK`` times the task count, so they are safe to broadcast.
        """
        spark = counts.sparkSession
        rows_per_salt = max(
            total_rows / (_SALTS_PER_TASK * parallelism(spark)),
            min_rows or _MIN_ROWS_PER_SALT,
        )
        salts = counts.withColumn(
            "count", F.ceil(F.col("count") / rows_per_salt)
        ).filter(F.col("count") > 1)
        hot_keys = salts.collect()
        return cls(
            (
                F.broadcast(create_small_df(spark, hot_keys, salts.schema))
                if hot_keys
                else None
            ),
            counts.columns[0],
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        nulls_match: bool = False,
    ) -> DataFrame:
        """Inner, left, semi or anti join on keys including ``key``, replicating hot ``right`` rows for each salt."""
        if self.hot_keys is None:
            return _join(left, right, list(keys), how, nulls_match)
        # Make both temporary column names longer than any existing name to avoid collisions.
        salt_col = "_" * max(map(len, [*left.columns, *right.columns])) + "salt"
        count_col = f"{salt_col}s"

        def with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
            joined = df.join(
                self.hot_keys.toDF(salt_col, count_col),
                F.col(self.key).eqNullSafe(F.col(salt_col)),
                "left",
            )
            return joined.withColumn(salt_col, salt_expr).drop(count_col)

        num_salts = F.coalesce(count_col, F.lit(1))
        hashable_cols = (
            F.col(f"`{name}`")
            for name, data_type in left.dtypes
            if "map<" not in data_type
        )
        # The partition ID spreads duplicate rows across salts. Unlike a random salt, it is stable across retries.
        salted_left = with_salt(
            left, F.pmod(F.xxhash64(*hashable_cols, F.spark_partition_id()), num_salts)
        )
        replicated_right = with_salt(
            right, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return _join(
            salted_left, replicated_right, [*keys, salt_col], how, nulls_match
        ).drop(salt_col)


# For pre-aggregated data, which has no hot keys.
NO_SALTING = Salting()


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join with a narrow, materialized lookup table, using a broadcast join if it is small or else a salted join."""
    is_id_only = lookup.dtypes == [(key, "bigint")]
    if lookup.count() <= MAX_BROADCAST_ROWS * (_IDS_PER_ROW if is_id_only else 1):
        return df.join(F.broadcast(lookup), key, how)
    return Salting.for_records(df, key).join(df, lookup, [key], how)


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, nulls_match: bool
) -> DataFrame:
    if not nulls_match:
        return left.join(right, keys, how)
    key_aliases = {name: f"_other_{name}" for name in keys}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )
