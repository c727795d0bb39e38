"""Tests that ranks and running aggregates stay exact when a group is split across many blocks."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from fleetplace.operators import ordering
from fleetplace.runtime import create_small_df
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def keyed():
    """Return (group, sort key, amount) rows skewed toward one group, with keys spanning about 40 blocks."""
    rng = random.Random(3)
    keys = sorted(
        rng.sample(
            range(
                -(20 << ordering.SORTED_BLOCK_BITS), 20 << ordering.SORTED_BLOCK_BITS
            ),
            600,
        )
    )
    return [(rng.choice("aaab"), key, rng.randint(-50, 50)) for key in keys] + [
        ("c", 0, 1)
    ]


def make_keyed_df(spark, rows):
    return create_small_df(
        spark, rows, "g string, sort_key bigint, amount bigint"
    ).repartition(5)


@pytest.mark.parametrize(
    ("running", "step"),
    [(ordering.running_sums, int.__add__), (ordering.running_minima, min)],
)
def test_running_aggregates_accumulate_across_blocks(spark, keyed, running, step):
    expected = []
    for group in "abc":
        rows = [row for row in keyed if row[0] == group]
        expected += [
            (*row, acc)
            for row, acc in zip(
                rows, accumulate((r[2] for r in rows), step), strict=True
            )
        ]
    assert_rows_equal(
        running(make_keyed_df(spark, keyed), {"so_far": F.col("amount")}, by=["g"]),
        expected,
    )


@pytest.mark.parametrize("position", [0, 1, 77, 300, 601])
def test_nth_sort_key(spark, keyed, position):
    groups = {
        group: [key for name, key, _ in keyed if name == group] for group in "abc"
    }
    expected = [
        (group, keys[position - 1], len(keys))
        for group, keys in groups.items()
        if 1 <= position <= len(keys)
    ]
    assert_rows_equal(
        ordering.nth_sort_key(make_keyed_df(spark, keyed), "g", F.lit(position)),
        expected,
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "values",
    [
        [],
        [None],
        [4],
        [1, 2],
        [1, 1, 9, 9],
        [5, 5, 5, None, 8],
        [2**62, 2**63 - 1],
        list(range(-40, 61)) + [7] * 33,
    ],
)
def test_exact_median(spark, values):
    non_null = [value for value in values if value is not None]
    df = create_small_df(spark, [(value,) for value in values], "rate bigint")
    assert_rows_equal(
        ordering.exact_median(df, "rate"),
        [(statistics.median(non_null) if non_null else None,)],
    )
