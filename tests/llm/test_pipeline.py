"""End-to-end tests of every corpus pipeline stage on sample, edge-case and empty tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetplace import cli
from fleetplace.llm.tables import LABELS_SCHEMA
from fleetplace.runtime import create_small_df
from fleetplace.sources.tables import read_table, write_table
from tests.llm.brute_force import (
    SECRET_RULES,
    find_base_spans,
    find_near_duplicates,
    split_words,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    private_key_cases,
    generate_prose,
    read_sample_column,
    add_conflicting_columns,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    tokenized = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect()
    filtered, deduplicated, redacted = (
        read_sample_column(tmp_path, name, "doc_id", "text") for name in STAGE_NAMES[:3]
    )
    mixed = pq.read_table(tmp_path / "source_mix.parquet")

    quality, toxic = (
        read_sample_column(sample_dir, "labels", "doc_id", name)
        for name in ("quality", "toxic")
    )
    misclassified = [
        doc_id
        for doc_id in quality
        if (doc_id in filtered) != (quality[doc_id] and not toxic[doc_id])
    ]
    assert len(misclassified) < 0.03 * len(quality)
    assert (
        deduplicated.keys()
        == {row[0] for row in find_near_duplicates(filtered, 0.8) if row[3]}
        < filtered.keys()
    )
    changed_ids = {
        doc_id for doc_id, text in deduplicated.items() if redacted[doc_id] != text
    }
    assert (
        changed_ids
        == {
            doc_id
            for doc_id, text in deduplicated.items()
            if find_base_spans(text, SECRET_RULES)
        }
        != set()
    )
    assert not any(find_base_spans(text, SECRET_RULES) for text in redacted.values())
    word_counts = [
        sum(len(split_words(text)) for text in texts)
        for texts in (mixed["text"].to_pylist(), redacted.values())
    ]
    assert word_counts[0] == pytest.approx(1.5 * word_counts[1], rel=0.02)
    assert mixed.column_names == pq.read_schema(f"{sample_dir}/documents.parquet").names
    assert Counter(row.doc_id for row in tokenized) == Counter(
        mixed["doc_id"].to_pylist()
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in tokenized
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_and_empty_corpora(spark, tmp_path, rows):
    docs = add_conflicting_columns(
        documents(spark, rows),
        "kept",
        "grade",
        "size",
        "copies",
        "secrets",
        "token_ids",
        "decoded",
    )
    write_table(docs, str(tmp_path), "documents")
    write_table(
        create_small_df(spark, [(None, 1, 0), (1, None, None)], LABELS_SCHEMA),
        str(tmp_path),
        "labels",
    )

    tokenized = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()

    stage_outputs = [
        read_table(spark, str(tmp_path / "out"), name) for name in STAGE_NAMES[:-1]
    ]
    assert all(table.dtypes == docs.dtypes for table in stage_outputs)
    assert [table.count() for table in stage_outputs] == [
        len(rows),
        len(set(rows)),
        len(set(rows)),
        len(tokenized),
    ]
    assert all(row.round_trips for row in tokenized)


def test_handles_edge_cases_with_fitted_classifier_and_redacts_private_keys(
    spark, tmp_path
):
    key_cases = {
        100 + i: (generate_prose(400, seed=100 + i), *case)
        for i, case in enumerate(private_key_cases().items())
    }
    labelled_texts = {
        doc_id: (
            generate_prose(80, seed=doc_id)
            if doc_id % 2
            else generate_prose(80, seed=doc_id).upper()
        )
        for doc_id in range(200, 260)
    }
    rows = [
        *EDGE_CASE_ROWS,
        *labelled_texts.items(),
        *(
            (doc_id, f"{prefix}\n{text}")
            for doc_id, (prefix, text, _) in key_cases.items()
        ),
    ]
    labels = [
        *((doc_id, doc_id % 2, 0) for doc_id in labelled_texts),
        *((doc_id, 1, 0) for doc_id in (*key_cases, -2, 50, 50)),
        (None, 0, 1),
    ]
    write_table(documents(spark, rows), str(tmp_path), "documents")
    write_table(create_small_df(spark, labels, LABELS_SCHEMA), str(tmp_path), "labels")

    tokenized = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()

    redacted = read_sample_column(tmp_path / "out", "secret_scan", "doc_id", "text")
    assert redacted.keys() & labelled_texts.keys() == {
        doc_id for doc_id in labelled_texts if doc_id % 2
    }
    assert [redacted[doc_id] for doc_id in key_cases] == [
        f"{prefix}\n{expected}" for prefix, _, expected in key_cases.values()
    ]
    assert tokenized and all(row.round_trips for row in tokenized)


@pytest.mark.usefixtures("spark")
def test_corpus_jobs_run_from_cli(sample_dir, capsys):
    cli.main(
        [
            "source_mix",
            sample_dir,
            "--weights",
            "1",
            "0.5",
            "--budget",
            "0",
            "--show",
            "1",
        ],
        ["llm"],
    )
    assert "|   0.0|    0|" in capsys.readouterr().out
