"""Tests that near-duplicate groups match a brute-force comparison of all pairs."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fleetplace.llm import jobs
from fleetplace.llm.components import connected_components
from fleetplace.llm.exact_links import link_groups
from fleetplace.llm.hyperminhash import Sketcher
from fleetplace.llm.near_duplicates import (
    LinkingConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from fleetplace.runtime import create_small_df
from tests.llm.brute_force import (
    find_connected_components,
    find_near_duplicates,
    build_shingles,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_sample_column,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(rng.choice([2, 10**6]))}"
    return " ".join(words)


def test_shingle_set_sizes_match_distinct_shingle_counts():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert [len(shingles) for shingles in Sketcher().shingle_sets(pa.array(texts))] == [
        len(build_shingles(text)) for text in texts
    ]


@pytest.mark.parametrize(
    ("size", "similarity"), [(20, 0.6), (3_000, 0.0), (3_000, 0.5), (3_000, 1.0)]
)
def test_jaccard_estimates_are_unbiased(size, similarity):
    sketcher = Sketcher()
    rng = np.random.default_rng(0)
    estimates = []
    shift = round(size * (1 - similarity) / (1 + similarity))
    for _ in range(3_000 if similarity == 0 else 300):
        hashes = rng.integers(2**64, size=size + shift, dtype=np.uint64)
        left, right = sketcher.registers(
            [np.sort(hashes[:size]), np.sort(hashes[shift:])]
        )
        estimates += sketcher.estimate(
            left, size, right[None], np.array([size])
        ).tolist()
    assert np.mean(estimates) == pytest.approx(
        similarity, abs=4 * np.std(estimates) / len(estimates) ** 0.5 + 1e-12
    )


@pytest.mark.usefixtures("large_tables")
def test_connected_components_with_long_paths_hubs_and_self_loops(spark):
    nodes = random.Random(7).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:60], nodes[1:61], strict=True),
        *((nodes[99], leaf) for leaf in nodes[100:]),
        (5_000, 5_000),
    ]
    actual = connected_components(
        create_small_df(
            spark, edges + [edge[::-1] for edge in edges], "a bigint, b bigint"
        )
    )
    expected = find_connected_components([*nodes, 5_000], edges)
    assert_rows_equal(
        actual,
        [
            (node, component)
            for node, component in expected.items()
            if node != component
        ],
    )


def test_clusters_chains_and_shared_passages_with_small_block_size(spark, monkeypatch):
    monkeypatch.setattr("fleetplace.operators.skew.MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr("fleetplace.operators.skew._MIN_ROWS_PER_SALT", 20)
    rng = random.Random(8)
    passage = generate_prose(100, seed=1)
    texts = [
        *(
            apply_random_edits(generate_prose(150, seed=2), rng.randrange(6), rng)
            for _ in range(250)
        ),
        *(numbered_words(start, start + 100) for start in range(0, 210, 7)),
        *(
            f"{passage} {generate_prose(rng.randrange(3, 60), seed=100 + seed)}"
            for seed in range(120)
        ),
        *[generate_prose(40, seed=3)] * 300,
    ]
    texts = dict(zip(rng.sample(range(10_000), len(texts)), texts, strict=True))

    actual = near_duplicate_groups(
        documents(spark, texts.items()), LinkingConfig(0.85, block_documents=16)
    )

    assert_rows_equal(actual, find_near_duplicates(texts, 0.85))


@pytest.mark.parametrize(("values", "similarity"), [(6, 0.85), (40, 0.72), (2, 0.95)])
def test_templated_page_groups_match_brute_force(spark, values, similarity):
    rng = random.Random(values)
    words = numbered_words(0, 300).split()

    def generate_page():
        page_words = [
            f"{word}={rng.randrange(values)}" if i % 23 == 10 else word
            for i, word in enumerate(words)
        ]
        return " ".join(page_words[: rng.choice([300, 300, 300, 295])])

    texts = {doc_id: generate_page() for doc_id in range(700)}
    expected = find_near_duplicates(texts, similarity)
    actual = near_duplicate_groups(
        documents(spark, texts.items()), LinkingConfig(similarity, block_documents=4)
    )
    assert_rows_equal(actual, expected)
    assert 1 < len({row[2] for row in expected}) < len(texts)


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize("block_features", [20, 10_000])
def test_splitting_large_groups_preserves_connected_components(spark, block_features):
    rng = random.Random(5)
    fragments = [range(100 * i, 100 * i + rng.choice([1, 2, 5])) for i in range(40)]
    base_sets = [range(-size, 0) for size in (12, 30, 34, 70)]
    sets = {
        doc_id: {*rng.choice(base_sets)}.union(
            *rng.sample(fragments, rng.randrange(1, 5))
        )
        for doc_id in range(300)
    }
    components = {doc_id: doc_id if doc_id > 40 else 0 for doc_id in sets}
    member_rows = [
        (doc_id, components[doc_id], 0, len(sets[doc_id])) for doc_id in sets
    ]
    base_schema = "doc_id bigint, component bigint"
    members = create_small_df(
        spark, member_rows, f"{base_schema}, group bigint, n_shingles bigint"
    )
    shingles = create_small_df(
        spark,
        [
            (doc_id, components[doc_id], shingle)
            for doc_id in sets
            for shingle in sets[doc_id]
        ],
        f"{base_schema}, shingle bigint",
    )

    edges = link_groups(members, shingles, Fraction(4, 5), block_features).collect()

    similar_pairs = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert find_connected_components(
        sets, [*components.items(), *edges]
    ) == find_connected_components(sets, [*components.items(), *similar_pairs])


def test_handles_edge_cases_short_texts_and_similarity_at_threshold(spark):
    extra_texts = [
        "One  TWO",
        "one two\n",
        "two one",
        "É",
        "é",
        None,
        "",
        *(numbered_words(0, n) for n in (24, 21, 18)),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(extra_texts, start=100), (None, "one two")]

    actual = near_duplicate_groups(
        add_conflicting_columns(
            documents(spark, rows), "kept", "component", "registers"
        ),
        LinkingConfig(0.85),
    )

    texts = {row[0]: row[1] for row in rows if row[0] is not None}
    expected = {row[0]: row for row in find_near_duplicates(texts, 0.85)}
    assert_rows_equal(
        actual,
        [
            expected.get(row[0], (None, len(build_shingles(row[1])), None, True))
            for row in rows
        ],
    )
    assert [expected[doc_id][2] for doc_id in (101, 108, 109)] == [100, 107, 109]


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (3, "same"),
        (2, "SAME"),
        (2, "SAME"),
        (None, "same"),
        (None, "same"),
        (4, None),
        (5, None),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "kept").select(
        "text", "kept", "`a.b`", "doc_id"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated.select("doc_id"), [(2,), (None,), (None,), (4,), (5,)]
    )


def test_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).isEmpty()


def test_job_matches_brute_force(spark, sample_dir):
    texts = read_sample_column(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        jobs.near_duplicate_groups(spark, sample_dir), find_near_duplicates(texts, 0.85)
    )
