"""Tests that the secret scanner's trigram index prunes texts without missing a match. All credentials here are fake."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetplace.llm import jobs
from fleetplace.llm.secret_scan import BASE_RULES, RULES, find_secrets, redact_secrets
from fleetplace.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query
from tests.llm.brute_force import SECRET_RULES, summarize_base_spans, find_base_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    private_key_cases,
    read_sample_column,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

regex_templates = st.sampled_from(
    ["{}{}", "{}{}", "({}|{})", "(?:{})?{}", "(?:{}){{1,2}}{}", "(?i:{}){}"]
)
regex_patterns = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "é",
            "ab",
            "aba",
            "Bab",
            "[ab]",
            "[^a]",
            "[A-C]",
            ".",
            r"\b",
            "(?=a)",
            r"\w",
        ]
    ),
    lambda inner: st.builds(str.format, regex_templates, inner, inner),
    max_leaves=6,
)


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    return TrigramIndex(pa.array(texts), query.trigrams).candidates(query).tolist()


@settings(max_examples=300, deadline=None, derandomize=True)
@given(regex_patterns, st.sampled_from([re.ASCII, re.UNICODE]))
def test_every_matching_text_is_a_candidate(pattern, flags):
    rng = random.Random(0)
    compiled = re.compile(pattern, flags)
    texts = ["".join(rng.choices("aabbBAéÉ ", k=i % 12)) for i in range(400)]
    assert {index for index, text in enumerate(texts) if compiled.search(text)} <= set(
        candidates(compiled, texts)
    )


def test_index_prunes_texts_and_trigrams_do_not_cross_text_boundaries():
    texts = ["tok", "en", "a TOKEN", "token secre", "secret!", "", "oke tok ken"]
    assert candidates(re.compile("(?ai)(token|secret).?"), texts) == [2, 3, 4, 6]


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind
        for rule in RULES
        if build_trigram_query(re.compile(rule.pattern, re.ASCII)) == MATCH_ALL
    ] == ["hex"]


def test_base_spans_match_brute_force(spark):
    rng = random.Random(2)
    fragments = ["Token", "api_key", "ſecret", "toKen", "=", " : ", '"', "'"]
    fragments += ["abc", "0123456789ab", "AKIA", "ABCD2345", "🚀", " "]
    rows = EDGE_CASE_ROWS + [
        (100 + i, "".join(rng.choices(fragments, k=60))) for i in range(300)
    ]

    actual = find_secrets(
        add_conflicting_columns(documents(spark, rows), "secrets"), BASE_RULES
    ).collect()

    expected = [(row[0], find_base_spans(row[1], SECRET_RULES)) for row in rows]
    assert_rows_equal(
        [(row.doc_id, [span[:3] for span in row.secrets]) for row in actual], expected
    )
    assert {span[0] for _, spans in expected for span in spans} == SECRET_RULES.keys()


def test_redaction_masks_secrets_and_preserves_other_content(spark):
    cases = {
        f'\ufeff🚀 token = "{"ab" * 20}" é': '\ufeff🚀 token = "[ASSIGN]" é',
        f"use ghp_{'X' * 36}, or xoxb-{'7' * 12}": "use [GITHUB], or [SLACK]",
        f"AKIA{'Z' * 16}": "[ACCESS]",
        "db://me:made-up@host/x": "db://me:[LOGIN]@host/x",
        "-----BEGIN EC PRIVATE KEY-----\nmadeUp\n-----END EC PRIVATE KEY-----.": "[PRIVATE_KEY].",
        "a token: short, and a secret plan": "a token: short, and a secret plan",
        None: None,
    }
    docs = add_conflicting_columns(documents(spark, enumerate(cases)), "secrets")
    redacted = redact_secrets(docs)
    assert redacted.dtypes == docs.dtypes
    assert_rows_equal(
        redacted,
        add_conflicting_columns(documents(spark, enumerate(cases.values())), "secrets"),
    )


def test_redacts_entire_private_keys_but_not_mentions(spark):
    cases = private_key_cases()
    unterminated_keys = [
        "-----BEGIN PRIVATE KEY----- " * 20_000,
        "-----END PRIVATE KEY-----" + f"\n{'Z' * 64}" * 20_000,
    ]
    cases |= {text: text for text in unterminated_keys}
    assert_rows_equal(
        redact_secrets(documents(spark, enumerate(cases)))["doc_id", "text"],
        enumerate(cases.values()),
    )


@pytest.mark.parametrize("operator", [find_secrets, redact_secrets])
def test_empty_input_and_all_null_texts(spark, no_docs, operator):
    assert operator(no_docs).isEmpty()
    assert [row.text for row in operator(documents(spark, [(1, None)])).collect()] == [
        None
    ]


def test_redacts_text_with_many_secrets(spark):
    docs = documents(spark, [(1, f"é {'f' * 24} " * 30_000)])
    assert redact_secrets(docs).first().text == "é [HEX] " * 30_000


def test_job_reports_every_document(spark, sample_dir):
    texts = read_sample_column(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, *summarize_base_spans(text, SECRET_RULES))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(jobs.secret_findings(spark, sample_dir).drop("spans"), expected)
