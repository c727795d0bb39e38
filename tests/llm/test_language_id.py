"""Tests for training a language identifier on labelled texts and predicting from the full text."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetplace.llm import jobs, language_id
from fleetplace.llm.language_id import (
    NgramHashing,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    read_sample_column,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

TRAINING_ROWS = [
    (seed, generate_prose(80, lang, seed), lang)
    for seed, lang in enumerate(["en", "en", "de", "ru"] * 3)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(
            spark,
            [*TRAINING_ROWS, (90, None, "xx"), (91, "42", "xx"), (92, "word", None)],
        )
    )


def bucket_counts(text):
    chunks = NgramHashing().sparse_rows(pa.array([text]))
    return Counter(bucket for *_, buckets in chunks for bucket in buckets.tolist())


def test_chunking_long_text_counts_each_ngram_once(monkeypatch):
    text = generate_prose(300, "ru")
    unchunked_counts = bucket_counts(text)
    monkeypatch.setattr(language_id, "_PIECE_CHARS", 50)
    assert bucket_counts(text) == unchunked_counts
    assert unchunked_counts.total() == 4 * (len(text) + 1)


def test_scores_match_naive_bayes_posteriors(spark, model):
    def joint_log_likelihood(lang, text):
        doc_counts = [
            bucket_counts(training_text)
            for _, training_text, label in TRAINING_ROWS
            if label == lang
        ]
        counts = sum(doc_counts, Counter())
        probs = [
            0.99 * counts[bucket] / counts.total() + 0.01 / 2**17
            for bucket in bucket_counts(text).elements()
        ]
        return np.log(len(doc_counts)) + np.log(probs).sum()

    expected = []
    for text in ("in", "e", "q", "ein"):
        likelihoods = np.exp(
            [joint_log_likelihood(lang, text) for lang in model.languages]
        )
        expected.append(
            (
                text,
                model.languages[likelihoods.argmax()],
                likelihoods.max() / likelihoods.sum(),
            )
        )
    actual = identify_languages(
        documents(spark, [(0, row[0]) for row in expected]), model
    )
    assert_rows_equal(
        actual.select("text", "lang_pred", "score"), expected, tolerance=1e-4
    )


def test_prediction_uses_full_text(spark, model):
    docs = documents(
        spark, [(1, f"{generate_prose(20_000)} {generate_prose(40_000, 'de')}", "en")]
    )
    assert identify_languages(docs, model).first().lang_pred == "de"


def test_texts_without_letters_are_undetermined(odd_docs, model):
    rows = identify_languages(
        add_conflicting_columns(odd_docs, "score", "LANG_PRED"), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.lang_pred in (
            ("de", "en", "ru") if any(map(str.isalpha, row.text or "")) else ("und",)
        )
        assert 0 <= row.score <= 1


def test_ties_resolve_to_first_language_alphabetically(spark):
    docs = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    assert_rows_equal(
        identify_languages(docs, fit_language_model(docs))["lang_pred", "score"],
        [("a", 0.5)] * 2,
    )


def test_empty_input_and_empty_training_set(no_docs, odd_docs, model):
    assert identify_languages(no_docs, model).isEmpty()
    untrained_predictions = identify_languages(odd_docs, fit_language_model(no_docs))
    assert_rows_equal(
        untrained_predictions["lang_pred", "score"].distinct(), [("und", 0.0)]
    )


def test_job_accuracy_on_held_out_documents(spark, sample_dir):
    labels = read_sample_column(sample_dir, "documents", "doc_id", "lang")
    rows = jobs.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
