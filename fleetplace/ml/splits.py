"""Deterministic train/test splits that are independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.hashing import DEFAULT_SEED, random_fraction, random_key
from fleetplace.functions.numeric import is_true, all_not_null
from fleetplace.operators.ordering import HASHED_BLOCK_BITS, SORT_KEY, nth_sort_key
from fleetplace.runtime import broadcast_if_small, materialize, spread

DEFAULT_TEST_SHARE = 0.2
# Maximum number of rows that one input row is exploded into within a single task.
_COPIES_PER_CHUNK = 10_000


def holdout_split(
    rows: DataFrame,
    keys: Sequence[str],
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``is_test``, sampled independently per value of ``keys``. Rows with equal keys go to the same split."""
    return rows.withColumn(
        "is_test", random_fraction(seed, "holdout", *keys) < test_share
    )


def split_with_counts(
    rows: DataFrame, test_share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split at row level, returning each distinct row once per split with its count in ``copies``.

    Duplicate rows have the same hash, so their count is divided between the splits with stochastic rounding. This
    preserves the test fraction even if duplicates of one row make up much of the table.
    """
    counts_df = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    return split_copies(
        counts_df, test_share, random_fraction(seed, "holdout", *rows.columns)
    )


def split_copies(
    counts_df: DataFrame, test_share: float, random_value: Column
) -> DataFrame:
    """Divide each row's ``copies`` into one row per ``is_test`` value, rounding with a ``random_value`` from 0 to 1."""
    copies = F.col("copies")
    test_copies = F.floor(copies * test_share + random_value)
    splits = F.explode(
        F.create_map(F.lit(True), test_copies, F.lit(False), copies - test_copies)
    )
    return counts_df.select(
        *counts_df.drop("copies").columns, splits.alias("is_test", "copies")
    ).filter(copies > 0)


def explode_copies(counts_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times. Rows with large counts are chunked and repartitioned to avoid skew."""
    copies = F.col("copies")
    chunks_df = (
        counts_df.filter(copies > _COPIES_PER_CHUNK)
        .withColumn(
            "done",
            F.explode(F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_CHUNK))),
        )
        .transform(spread, "done", *counts_df.columns)
        .withColumn("copies", F.least(copies - F.col("done"), F.lit(_COPIES_PER_CHUNK)))
        .drop("done")
    )
    return (
        counts_df.filter(copies <= _COPIES_PER_CHUNK)
        .unionByName(chunks_df)
        .withColumn("copy", F.explode(F.array_repeat(F.lit(True), copies.cast("int"))))
        .drop("copies", "copy")
    )


def stratified_split(
    rows: DataFrame,
    keys: Sequence[str],
    label: str = "label",
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag exactly ``test_share`` of each class as ``is_test``, rounded to the nearest row. ``keys`` must be unique.

    The rows with the smallest hashes form the test set. Only the cutoff hash is looked up, so no class is
    ever sorted in a single task.
    """
    hashed_df = materialize(
        rows.withColumn(SORT_KEY, random_key(seed, "stratified", *keys))
    )
    last_test_keys_df = nth_sort_key(
        hashed_df, label, F.round(F.col("group_size") * test_share), HASHED_BLOCK_BITS
    )
    cutoffs_df = broadcast_if_small(
        last_test_keys_df.select(label, F.col(SORT_KEY).alias("last_test_key"))
    )
    is_test = is_true(F.col(SORT_KEY) <= F.col("last_test_key"))
    return hashed_df.join(cutoffs_df, label, "left").select(
        *rows.columns, is_test.alias("is_test")
    )


def balanced_class_weights(
    rows: DataFrame, label: str = "label", fit_on: Column | None = None
) -> DataFrame:
    """Add a ``class_weight`` that gives every class the same total weight among rows matching ``fit_on``."""
    fit_df = rows if fit_on is None else rows.filter(fit_on)
    sizes_df = (
        fit_df.filter(all_not_null(label))
        .groupBy(label)
        .agg(F.count("*").alias("size"))
    )
    weights_df = sizes_df.select(
        label,
        (sizes_df.agg(F.avg("size")).scalar() / F.col("size")).alias("class_weight"),
    )
    return rows.join(broadcast_if_small(weights_df), label, "left").select(
        *rows.columns, "class_weight"
    )
