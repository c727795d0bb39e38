"""Tests that the trie built with a count-min prefilter matches one built node by node. All turns here are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetplace.llm import jobs
from fleetplace.llm.count_min import CountMinSketch
from fleetplace.llm.prefix_trie import build_trie
from fleetplace.llm.sequences import compute_group_digests
from fleetplace.llm.tables import CONVERSATIONS_SCHEMA, Corpus
from fleetplace.runtime import create_small_df
from tests.llm.brute_force import sha256, build_trie_rows
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows_equal

NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_bytes",
]


def describe_trie(trie):
    return trie.with_end_digests().select(*NODE_COLUMNS, "ends_sha256")


def group_conversations(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is not None, row[1] or 0)
    ):
        conversations[conv_id].append((role or "", text or ""))
    return {
        conv_id: turns
        for conv_id, turns in conversations.items()
        if conv_id is not None
    }


@pytest.mark.parametrize(("max_bytes", "least_proven"), [(2**20, 0.98), (1, 0.0)])
def test_sketch_detects_most_singleton_keys_without_false_positives(
    spark, max_bytes, least_proven
):
    keys = spark.range(60_000, numPartitions=5).select(
        F.xxhash64(F.col("id") % 50_000).alias("key"), "id"
    )
    keys = keys.union(spark.range(3, numPartitions=1).select(F.lit(7), F.lit(0)))
    is_singleton = F.col("id").between(10_000, 49_999)
    is_detected = CountMinSketch(keys, "key", max_bytes).proves_single("key")
    detection_rates = dict(
        keys.withColumn("proven", is_detected.cast("int"))
        .groupBy(is_singleton)
        .avg("proven")
        .collect()
    )
    assert detection_rates[False] == 0 and detection_rates[True] >= least_proven


@pytest.mark.usefixtures("many_partitions")
def test_sharded_sketch_detects_singletons_with_broadcast_under_one_bit_per_key(
    spark, monkeypatch
):
    monkeypatch.setattr("fleetplace.llm.count_min._COUNTERS_PER_SHARD", 2**20)
    monkeypatch.setattr("fleetplace.llm.count_min._BATCHES_PER_SEND", 2)
    # 1,000 keys occur twice, in different partitions, and one hot key accounts for a third of the rows.
    value = F.when(F.col("id") < 200_000, F.col("id") % 199_000).otherwise(-1)
    keys = spark.range(300_000, numPartitions=5).select(
        F.xxhash64(value).alias("key"), value.alias("value")
    )
    is_detected = (
        CountMinSketch(keys, "key", max_bytes=2**13).proves_single("key").cast("int")
    )
    detection_rates = dict(
        keys.withColumn("proven", is_detected)
        .groupBy(F.col("value") >= 1_000)
        .avg("proven")
        .collect()
    )
    assert detection_rates[False] == 0 and detection_rates[True] >= 0.99


@pytest.mark.usefixtures("many_partitions")
def test_digests_of_groups_spanning_many_partitions(spark):
    df = spark.range(-3_000, 30_000).select(
        (F.col("id") % 1_000 == 0).alias("group"), "id"
    )
    ids_by_group = {
        group: [i for i in range(-3_000, 30_000) if (i % 1_000 == 0) == group]
        for group in (True, False)
    }
    expected = [
        (group, sha256(",".join(map(str, ids)))) for group, ids in ids_by_group.items()
    ]
    assert_rows_equal(compute_group_digests(df, ["group"], "id"), expected)


def test_small_trie_has_expected_nodes_and_restores_conversations(spark):
    conversations = {
        10: ["hé", "yes", "bye"],
        9: ["hé", "yes"],
        2: ["hé", "no"],
        100: ["hé", "yes"],
        5: [],
    }
    rows = [
        (conv_id, i, "user", text)
        for conv_id, texts in conversations.items()
        for i, text in enumerate(texts)
    ]
    turns = create_small_df(spark, rows, CONVERSATIONS_SCHEMA)

    trie = build_trie(
        turns, create_small_df(spark, [(5,), (9,), (None,)], "conv_id bigint")
    )

    assert_rows_equal(
        describe_trie(trie),
        [
            (2, 0, None, 5, 1, 2, 15, sha256("5")),
            (2, 1, 2, 4, 2, 2, 15, sha256("")),
            (2, 2, 2, 1, 0, 1, 0, sha256("2")),
            (9, 2, 2, 3, 1, 1, 6, sha256("9,100")),
            (10, 3, 9, 1, 0, 1, 0, sha256("10")),
        ],
    )
    nodes = {
        (node.conv_id, node.depth): node for node in trie.with_texts(turns).collect()
    }

    def get_path_texts(conv_id, depth):
        node = nodes[conv_id, depth]
        return (
            [*get_path_texts(node.parent_conv_id, depth - 1), node.text]
            if depth
            else []
        )

    assert {
        end.member: get_path_texts(end.conv_id, end.depth)
        for end in trie.ends().collect()
    } == conversations


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize("is_large", [False, True])
def test_handles_edge_cases_skewed_prefixes_and_long_conversations(
    spark, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr("fleetplace.llm.sequences.MAX_WINDOW_ROWS", 5)
        monkeypatch.setattr("fleetplace.operators.ordering.SORTED_BLOCK_BITS", 6)
        monkeypatch.setattr("fleetplace.operators.skew.MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr("fleetplace.operators.skew._MIN_ROWS_PER_SALT", 50)
    rng = random.Random(1)
    edge_case_turns = [
        ("user", "a"),
        ("user", "🚀"),
        ("usera", None),
        ("usera", ""),
        (None, "usera"),
        ("", "x" * 3_000),
    ]
    conv_ids = [None, -(2**63), 2**63 - 1, *range(-300, 300)]
    rows = [
        (conv_id, i or None, *rng.choice(edge_case_turns))
        for conv_id in conv_ids
        for i in range(rng.randrange(1, 9))
    ]
    rows += [
        (conv_id, i, "user", "the same")
        for conv_id in range(1_000, 1_600)
        for i in (1, 2, 2)
    ]
    rows += [
        (conv_id, i, "user", str(i))
        for conv_id, n_turns in ((700, 2_000), (701, 1_200))
        for i in range(n_turns)
    ]
    turns = add_conflicting_columns(
        create_small_df(spark, rows, CONVERSATIONS_SCHEMA),
        "depth",
        "digest",
        "size",
        "parent",
        "group_size",
    )

    trie = build_trie(turns, sketch_bytes=1 if is_large else 2**20)

    assert_rows_equal(describe_trie(trie), build_trie_rows(group_conversations(rows)))


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (conv_id, 0, "user", text)
        for conv_id, texts in enumerate(["abcd", "dcba", "badc"])
        for text in texts
    ]
    nodes = build_trie(create_small_df(spark, rows, CONVERSATIONS_SCHEMA)).nodes
    assert_rows_equal(nodes["depth", "n_convs"], [(depth, 3) for depth in range(5)])


@pytest.mark.parametrize(
    "rows", [[], [(3, 0, "user", "hi"), (3, 1, None, None)]], ids=["none", "one"]
)
def test_empty_input_and_single_conversation(spark, rows):
    assert_rows_equal(
        describe_trie(build_trie(create_small_df(spark, rows, CONVERSATIONS_SCHEMA))),
        build_trie_rows(group_conversations(rows)),
    )


def test_job_lists_every_node_with_its_last_turn(spark, sample_dir):
    conversations = group_conversations(
        Corpus(spark, sample_dir).conversations.collect()
    )
    expected = [
        (*row[:-1], *[(None, None), *conversations[row[0]]][row[1]])
        for row in build_trie_rows(conversations)
    ]
    assert_rows_equal(
        jobs.conversation_trie(spark, sample_dir).select(*NODE_COLUMNS, "role", "text"),
        expected,
    )
