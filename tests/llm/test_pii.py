"""Tests for exact rule-based PII spans and boosted-tree classification of ambiguous ones. All PII here is synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetplace.llm import jobs
from fleetplace.llm.boosting import BoostedTrees, fit_calibration, sigmoid
from fleetplace.llm.pii import (
    PiiModel,
    find_personal_data,
    fit_pii_model,
    redact_personal_data,
)
from fleetplace.llm.pii_examples import generate_synthetic_examples
from fleetplace.runtime import create_small_df
from fleetplace.sources.tables import write_table
from tests.llm.brute_force import PERSONAL_RULES, summarize_base_spans, find_base_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_column,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, physical_plan


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def find_certain_spans(docs, model):
    rows = find_personal_data(docs, model).collect()
    return [
        (row.doc_id, [span[:3] for span in row.personal if span.is_certain])
        for row in rows
    ]


def test_trees_learn_feature_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(80, size=(1_500, 4))
    labels = (features[:, 0] > 20) ^ (features[:, 2] > 50)
    trees = BoostedTrees.fit(features[:1_200], labels[:1_200], rounds=10, depth=3)

    margins = trees.margins(features[1_200:])
    assert np.mean((margins > 0) == labels[1_200:]) > 0.98
    features_df = create_small_df(
        spark, zip(features[1_200:].tolist()), "features array<int>"
    )
    assert_rows_equal(
        features_df.select(trees.margin(F.col("features"))),
        zip(margins.tolist()),
        ordered=True,
    )


def test_calibration_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(20_000) < sigmoid(0.5 * margins - 1)
    assert fit_calibration(margins, labels) == pytest.approx((0.5, -1), abs=0.06)


def test_certain_spans_match_brute_force(spark, model):
    rng = random.Random(6)
    fragments = [*"a_@..- +(01🚀", "b.c", "2.5.", "256", "0007", "4111111111111111"]
    rows = [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 1_000]
    rows += [(100 + i, "".join(rng.choices(fragments, k=50))) for i in range(500)]

    expected = [(row[0], find_base_spans(row[1], PERSONAL_RULES)) for row in rows]
    assert_rows_equal(
        find_certain_spans(
            add_conflicting_columns(documents(spark, rows), "personal"), model
        ),
        expected,
    )
    assert {span[0] for _, spans in expected for span in spans} == PERSONAL_RULES.keys()


def test_long_repetitive_texts_avoid_stack_overflow_and_quadratic_time(spark, model):
    long_texts = [
        "x" * 300_000,
        "1" * 100_000,
        "1 " * 30_000,
        "+1" + " " * 100_000,
        "a@b" + ".c" * 50_000,
    ]
    spans_by_doc = dict(
        find_certain_spans(
            documents(spark, enumerate([*long_texts, "é a@b.c " * 8_000])), model
        )
    )
    assert [len(spans_by_doc[doc_id]) for doc_id in range(6)] == [0, 0, 0, 0, 1, 8_000]
    assert spans_by_doc[5][-1] == ("email", 63_994, 63_999)


def test_context_disambiguates_similar_values(spark, model):
    cases = {
        "Please call 415-555-0132 today": "Please call [PHONE] today",
        "Your order 415-555-0132 has left": None,
        "Was born on 1984-03-12.": "Was born on [BIRTH_DATE].",
        "Was published 1984-03-12.": None,
        "Mistyped card 4111 1111 1111 1112, sorry": "Mistyped card [CARD], sorry",
        "Ask sam [at] example [dot] org, or sam@example.org": "Ask [EMAIL], or [EMAIL]",
        "🚀 +1 (415) 555-0132 from 10.0.0.1": "🚀 [PHONE] from [IP]",
        "From 1990-2015 it grew to 12 500 000, at version 2.0.": None,
        f'The key = "{"0123456789abcdef" * 2}" is no person': None,
        None: None,
    }
    redacted = redact_personal_data(documents(spark, enumerate(cases)), model).orderBy(
        "doc_id"
    )
    assert [row.text for row in redacted.collect()] == [
        expected or text for text, expected in cases.items()
    ]


def test_precision_and_recall_on_unseen_examples(spark, model):
    examples = generate_synthetic_examples(spark, 1_500, seed=1).withColumnRenamed(
        "personal", "truth"
    )
    rows = find_personal_data(examples, model).collect()
    assert (
        np.mean(
            [
                bool(row.truth)
                for row in rows
                if any(not span.is_certain for span in row.personal)
            ]
        )
        > 0.95
    )
    assert np.mean([bool(row.personal) for row in rows if row.truth]) > 0.95


def test_context_keywords_match_whole_words_only(spark, model):
    cases = {
        "Typically 100-2000 samples": None,
        "a stubborn bug since 2021-04-05": None,
        "The syntax error at 12345678 bytes": None,
        "Our department line is 415-555-0132": "Our department line is [PHONE]",
        "My phone: 4155550132": "My phone: [PHONE]",
    }
    redacted = redact_personal_data(documents(spark, enumerate(cases)), model).orderBy(
        "doc_id"
    )
    assert [row.text for row in redacted.collect()] == [
        expected or text for text, expected in cases.items()
    ]


def test_precision_and_recall_on_unseen_templates(spark, model):
    phones = ["(202) 555-0143", "202-555-0178", "2025550199", "01632 960123"]
    dates = ["1979-11-30", "30/11/1979", "7/4/1962"]
    id_numbers = ["987654321", "X98765432", "987-65-4321"]
    pii_templates = {
        "You can reach the front desk at {} after noon.": phones,
        "Give me a ring on {}!": phones,
        "If the parcel is late, telephone {} and ask for Kim": phones,
        "Meine Handy-Nummer lautet {}.": phones,
        "Mi teléfono es {}, gracias": phones,
        "The patient, born in Leeds on {}, was admitted": dates,
        "Their birthday is {}.": dates,
        "Date de naissance : {}": dates,
        "I lost my passport, number {}, on the train": id_numbers,
        "Enter the applicant's SSN ({}) below": id_numbers,
    }
    non_pii_templates = {
        "The treaty took effect on {} and still holds.": dates,
        "A newborn star was sighted {}": dates,
        "We locally cached {} rows": ["2025550199", "300-4000", "12 345 678"],
        "The galaxy holds some {} stars": ["2025550199", "987654321", "200-4000"],
        "Please quote invoice {} when you call.": phones + id_numbers,
        "Nobody answered the phone. Later the counter read {}": [
            "2025550199",
            "987654321",
        ],
        "Call support and give them ticket {}": phones,
        "The tax was levied {}.": ["1914-1918", "2001-2009"],
    }
    cases = [
        (template.format(value), template in pii_templates)
        for template, values in (pii_templates | non_pii_templates).items()
        for value in values
    ]
    rows = find_personal_data(
        documents(spark, enumerate(text for text, _ in cases)), model
    ).collect()
    assert np.mean([cases[row.doc_id][1] for row in rows if row.personal]) >= 0.95
    assert np.mean([bool(row.personal) for row in rows if cases[row.doc_id][1]]) >= 0.9


def test_job_loads_saved_model(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    write_table(
        documents(spark, [(1, "call 415-555-0132")]), str(tmp_path), "documents"
    )
    assert PiiModel.load(spark, str(tmp_path)) == model
    assert (
        jobs.personal_data_findings(spark, str(tmp_path), str(tmp_path)).first().spans
        == "phone:5:17"
    )


def test_untrained_model_redacts_only_rule_based_spans(spark, no_docs):
    untrained_model = fit_pii_model(generate_synthetic_examples(spark, 0))
    docs = documents(spark, [(1, "call 415-555-0132 or a@example.org")])
    assert (
        redact_personal_data(docs, untrained_model).first().text
        == "call 415-555-0132 or [EMAIL]"
    )
    assert find_personal_data(no_docs, untrained_model).isEmpty()


def test_job_reports_every_document_without_python_udfs(spark, sample_dir):
    texts = read_sample_column(sample_dir, "documents", "doc_id", "text")
    findings = jobs.personal_data_findings(spark, sample_dir)
    rows = findings.collect()
    assert_rows_equal(
        [row[:-1] for row in rows],
        [
            (doc_id, *summarize_base_spans(text, PERSONAL_RULES))
            for doc_id, text in texts.items()
        ],
    )
    assert all(
        bool(row.spans)
        == (any(row[1:5]) or bool(re.search(r"\b\d{16}\b", texts[row.doc_id])))
        for row in rows
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(findings))
