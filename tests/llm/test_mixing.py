"""Tests that source mixing meets each source's target and samples the same documents as sorting by key."""

import random
from collections import defaultdict

import pytest

from fleetplace.llm import jobs, mixing
from fleetplace.runtime import create_small_df
from tests.llm.brute_force import split_words
from tests.llm.corpus import EDGE_CASE_ROWS, read_sample_column, add_conflicting_columns
from tests.support import assert_rows_equal, physical_plan

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sizes = create_small_df(
        spark,
        [(0, source, 1) for source in ("a", None, "B", "🚀", "\uffff", "", "a")],
        SIZES_SCHEMA,
    )
    expected = [
        ("", 5.0),
        ("B", 2.0),
        ("a", 1.0),
        ("\uffff", 5.0),
        ("🚀", 2.0),
        (None, 1.0),
    ]
    assert_rows_equal(mixing.assign_cyclic_weights(sizes, (5, 2, 1)), expected)


def test_redistributes_excess_budget_from_capped_sources(spark):
    size_rows = [
        (1, "tiny", 10),
        (2, "small", 240),
        (3, None, 750),
        (4, "empty", 0),
        (5, "unwanted", 0),
        (6, "unknown", 0),
    ]
    weight_rows = [
        ("tiny", 5.0),
        ("small", 2.0),
        (None, 1.0),
        ("empty", 9.0),
        ("unwanted", -1.0),
    ]
    sizes = create_small_df(spark, size_rows, SIZES_SCHEMA)
    weights = create_small_df(spark, weight_rows, WEIGHTS_SCHEMA)

    mixes = mixing.assign_copies(
        sizes, mixing.plan_mixes(sizes, weights, [0.2, 1.5, 9])
    ).orderBy("budget", "doc_id")

    targets = [20, 120, 60, 0, 0, 0, 20, 480, 1000, 0, 0, 0, 20, 480, 1500, 0, 0, 0]
    assert [row.target for row in mixes.collect()] == pytest.approx(targets)


@pytest.mark.usefixtures("large_tables")
def test_threshold_samples_match_sorting_and_nest_across_budgets(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, rng.choice("aaaaaabc"), rng.randrange(200)) for doc_id in range(40_000)
    ]
    sizes = create_small_df(spark, rows, SIZES_SCHEMA)
    plan = mixing.plan_mixes(
        sizes, mixing.assign_cyclic_weights(sizes, (5, 2, 1)), [0.3, 1.5]
    )

    mixes = defaultdict(list)
    copies = defaultdict(list)
    for row in (
        mixing.assign_copies(sizes, plan)
        .orderBy("budget", mixing._document_key(42))
        .collect()
    ):
        mixes[row.source, row.budget].append(row)
        copies[row.doc_id].append(row.copies)

    for sorted_rows in mixes.values():
        full_passes, remaining = divmod(
            sorted_rows[0].target, sorted_rows[0].source_size
        )
        for row in filter(lambda row: row.size, sorted_rows):
            assert row.copies == full_passes + (2 * remaining >= row.size)
            remaining -= row.size
    assert all(smaller <= larger for smaller, larger in copies.values())


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_upsampling_edge_case_rows_preserves_columns(
    odd_docs, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("fleetplace.operators.skew.MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr("fleetplace.operators.skew._MIN_ROWS_PER_SALT", 2)
    docs = add_conflicting_columns(odd_docs, "size", "copies", "target", "source_key")
    sizes = mixing.compute_document_sizes(docs)
    assert_rows_equal(
        sizes, [(row[0], row[3], len(split_words(row[1]))) for row in EDGE_CASE_ROWS]
    )

    mix = mixing.sample_mix(
        docs, mixing.plan_mixes(sizes, mixing.assign_cyclic_weights(sizes, [1]), [2]), 2
    )

    assert mix.dtypes == docs.dtypes
    assert_rows_equal(mix, docs.union(docs))
    assert not broadcast_rows or "Sort" not in physical_plan(mix)


def test_empty_input(no_docs):
    sizes = mixing.compute_document_sizes(no_docs)
    assert mixing.assign_copies(
        sizes, mixing.plan_mixes(sizes, mixing.assign_cyclic_weights(sizes, [1]), [1])
    ).isEmpty()


def test_job_meets_each_target_within_half_a_document(spark, sample_dir):
    texts = read_sample_column(sample_dir, "documents", "doc_id", "text")
    rows_by_source = defaultdict(list)
    rows = jobs.source_mix(spark, sample_dir).collect()
    for row in rows:
        assert row.size == len(split_words(texts[row.doc_id]))
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[row.source].append(row)

    assert sum(group[0].target for group in rows_by_source.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    for group in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(row.size for row in group) / 2
        )
    assert_rows_equal(jobs.source_mix(spark, sample_dir), rows)
