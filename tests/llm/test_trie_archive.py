"""Tests that conversations round-trip through the trie archive. All turns here are synthetic."""

import random

import pytest

from fleetplace.llm.tables import CONVERSATIONS_SCHEMA
from fleetplace.llm.trie_archive import (
    NODES,
    restore_conversations,
    store_conversations,
)
from fleetplace.runtime import create_small_df
from fleetplace.sources.tables import read_table
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows_equal


@pytest.mark.usefixtures("large_tables")
def test_round_trip_with_deep_branching_skewed_prefixes_and_long_conversations(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    edge_case_turns = [
        ("user", "a"),
        ("user", "🚀"),
        (None, "a"),
        ("user", None),
        ("", "x" * 3_000),
    ]
    conversations = {
        conv_id: rng.choices(edge_case_turns, k=rng.randrange(1, 7))
        for conv_id in [-(2**63), 2**63 - 1, *range(-100, 100)]
    }
    # Each conversation extends the shared prefix by one turn, so the last path branches nine times.
    conversations |= {
        200 + n_turns: [("user", "on")] * n_turns + [("user", "off")]
        for n_turns in range(1, 11)
    }
    conversations |= {
        conv_id: [("system", "be brief"), ("user", str(conv_id % 50))]
        for conv_id in range(1_000, 1_400)
    }
    conversations |= {
        conv_id: [("user", str(i)) for i in range(n_turns)]
        for conv_id, n_turns in ((700, 64), (701, 300), (702, 128))
    }
    rows = [
        (conv_id, 3 * i or None, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    turns = add_conflicting_columns(
        create_small_df(
            spark, [*rows, (None, 0, "user", "lost")], CONVERSATIONS_SCHEMA
        ),
        "depth",
        "member",
    )

    store_conversations(turns, str(tmp_path))

    normalized = {
        conv_id: [(role or "", text or "") for role, text in conv_turns]
        for conv_id, conv_turns in conversations.items()
    }
    prefixes = {
        tuple(conv_turns[: i + 1])
        for conv_turns in normalized.values()
        for i in range(len(conv_turns))
    }
    assert (
        read_table(spark, str(tmp_path), NODES).count() == len(prefixes) < len(rows) / 2
    )
    expected = [
        (conv_id, i, *turn)
        for conv_id, conv_turns in normalized.items()
        for i, turn in enumerate(conv_turns)
    ]
    requested_ids = create_small_df(
        spark, [(210,), (210,), (702,), (999,), (None,)], "conv_id bigint"
    )
    assert_rows_equal(
        restore_conversations(spark, str(tmp_path), requested_ids),
        [row for row in expected if row[0] in (210, 702)],
    )
    monkeypatch.setattr("fleetplace.operators.skew.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("fleetplace.operators.skew._MIN_ROWS_PER_SALT", 20)
    assert_rows_equal(restore_conversations(spark, str(tmp_path)), expected)


def test_empty_input(spark, tmp_path):
    store_conversations(create_small_df(spark, [], CONVERSATIONS_SCHEMA), str(tmp_path))
    assert restore_conversations(spark, str(tmp_path)).isEmpty()
