"""Tests that line deduplication removes lines shared across documents and leaves other lines unchanged."""

import random
import re

import duckdb
import pytest

from fleetplace.definitions import get_job_sql
from fleetplace.llm import jobs
from fleetplace.llm.line_dedup import count_lines, drop_shared_lines, list_shared_lines
from fleetplace.sources.tables import write_table
from tests.llm.brute_force import sha256, remove_shared_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_column,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, physical_plan

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def test_drops_shared_lines_from_small_corpus(spark):
    texts = [
        "Menu\none\n\nmenu",
        " MENU\r\nÉté\n",
        "\tmenu ",
        "twice\ntwice\ntwice\nété\n\n",
        "été\n menu",
    ]
    cleaned = drop_shared_lines(documents(spark, enumerate(texts)), min_documents=3)
    changed_rows = [(0, "one\n", 4, 2, 4), (1, "Été\n", 3, 1, 4), (2, "", 1, 1, 0)]
    assert_rows_equal(
        cleaned.select(*RESULT_COLUMNS, "n_chars"),
        [*changed_rows, (3, texts[3], 6, 0, 23), (4, texts[4], 2, 0, 9)],
    )


def test_document_with_multiple_rows_is_counted_once(spark):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (1, "b\na"),
        (None, "a\nb"),
        (None, "a\nb"),
        (None, "b"),
    ]
    cleaned = drop_shared_lines(documents(spark, rows), min_documents=3)
    assert_rows_equal(
        cleaned["doc_id", "text"], [*[(1, "a")] * 3, *[(None, "a")] * 2, (None, "")]
    )


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize(
    ("min_chars", "is_large"), [(1, False), (1, True), (0, True), (4, False)]
)
def test_handles_edge_cases_skewed_lines_and_duplicate_rows(
    spark, monkeypatch, min_chars, is_large
):
    if is_large:
        monkeypatch.setattr("fleetplace.llm.line_dedup._MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr("fleetplace.operators.skew.MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr("fleetplace.operators.skew._MIN_ROWS_PER_SALT", 20)
    rng = random.Random(3)
    fragments = [
        *"aAbKKKİéÉ🚀\n\n\n \t\r\x0b\x0c\x1c\xa0\x00",
        "\nAll rights reserved\n",
    ]
    rows = [row[:2] for row in EDGE_CASE_ROWS] + [
        (7_000, "all rights reserved\nonce")
    ] * 300
    rows += [
        (rng.choice([None, 100 + i]), "".join(rng.choices(fragments, k=30)))
        for i in range(400)
    ]
    rows.append(
        (8_000, "".join(f"line {i}\nall rights reserved\n" for i in range(100_000)))
    )
    docs = add_conflicting_columns(
        documents(spark, rows), "n_lines", "n_dropped", "row", "line", "at", "positions"
    )

    cleaned = drop_shared_lines(docs, 5, min_chars)

    assert cleaned.columns == docs.columns
    assert_rows_equal(
        cleaned.select(*RESULT_COLUMNS), remove_shared_lines(rows, 5, min_chars)
    )


def test_incremental_dedup_with_stored_counts_matches_full_recompute(spark, tmp_path):
    rng = random.Random(5)
    rows = [
        (doc_id, "\n".join(f"Line {rng.randrange(60)}" for _ in range(4)))
        for doc_id in range(60)
    ]
    first_batch, second_batch, latest_batch = (
        documents(spark, rows[start : start + 20]) for start in (0, 20, 40)
    )
    counts = write_table(
        count_lines(first_batch).union(count_lines(second_batch)),
        str(tmp_path),
        "line_counts",
    )

    cleaned = drop_shared_lines(latest_batch, 5, earlier_counts=counts)

    expected = [row for row in remove_shared_lines(rows, 5) if row[0] >= 40]
    assert_rows_equal(cleaned.select(*RESULT_COLUMNS), expected)
    assert expected != list(remove_shared_lines(rows[40:], 5))


def test_lists_each_shared_line_once(spark):
    rows = [(None, "Menu\n ÉTÉ Ok\nmenu")] * 2 + [
        (1, "\tMENU\r\n\nown"),
        (2, "ÉtÉ ok\n\nété ok"),
        (3, None),
        (4, ""),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "positions", "line", "row")
    assert_rows_equal(
        list_shared_lines(docs, min_documents=2), [("menu", 2, 5), ("ÉtÉ ok", 2, 3)]
    )


def test_empty_input(no_docs):
    assert drop_shared_lines(no_docs).isEmpty()
    assert list_shared_lines(no_docs).isEmpty() and count_lines(no_docs).isEmpty()


def test_job_matches_brute_force_and_sql_without_python_udfs(spark, sample_dir):
    texts = read_sample_column(sample_dir, "documents", "doc_id", "text").items()
    expected = [
        (doc_id, *counts, sha256(text))
        for doc_id, text, *counts in remove_shared_lines(texts, 10)
    ]
    actual = jobs.line_digests(spark, sample_dir)
    assert_rows_equal(actual, expected)
    assert any(row[2] for row in expected) and not re.search(
        "Python|Pandas|Arrow", physical_plan(actual)
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_rows_equal(
            connection.sql(get_job_sql(jobs.line_digests)).fetchall(), expected
        )
