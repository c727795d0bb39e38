"""Tests that base metrics are exact and that Jensen-Shannon distances separate prose from low-quality text."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from fleetplace.llm import jobs
from fleetplace.llm.quality_rules import (
    BASE_COLUMNS,
    QualityRules,
    apply_quality_rules,
    jensen_shannon_distance,
)
from tests.llm.brute_force import compute_text_metrics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    read_sample_column,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, physical_plan

PROSE_ROWS = [
    (100 + seed, generate_prose(300, lang, seed), lang)
    for seed, lang in enumerate(["en", "de", "ru"] * 8)
]


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(1)
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(["a ", "b ", "a", "\n", "1 "], k=n)))
        for n in range(120)
    ]

    scored = apply_quality_rules(
        add_conflicting_columns(documents(spark, rows), "n_words", "kept", "word")
    )

    expected = [(row[0], *compute_text_metrics(row[1])) for row in rows]
    expected = [(*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in expected]
    assert_rows_equal(scored.select("doc_id", *BASE_COLUMNS, "base_failed"), expected)
    assert scored.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_rejects_low_quality_text_and_keeps_prose_regardless_of_language_label(spark):
    words = generate_prose(200, seed=99).split()
    cases = {
        " ".join(f"{word}###" for word in words): False,
        " | ".join(words): False,
        " ".join(words).upper(): False,
        " ".join(word for word in words if len(word) > 4): False,
        generate_prose(200, "ru", 99): True,
        generate_prose(50, seed=98): True,
        generate_prose(49, seed=98): False,
    }
    spam_rows = [(1000 + i, " | ".join(words), "en") for i in range(40)]
    docs = documents(
        spark,
        [
            *((doc_id, text, "en") for doc_id, text in enumerate(cases)),
            *PROSE_ROWS,
            *spam_rows,
        ],
    )

    scored = {row.doc_id: row for row in apply_quality_rules(docs).collect()}

    assert [scored[doc_id].kept for doc_id in range(len(cases))] == list(cases.values())
    assert scored[4].nearest_lang == "ru"
    assert all(
        scored[doc_id].kept and scored[doc_id].nearest_lang == lang
        for doc_id, _, lang in PROSE_ROWS
    )


def test_short_texts_are_exempt_from_distance_thresholds(spark):
    docs = documents(spark, [(1, "ERROR 404 ###", "en"), *PROSE_ROWS])
    row = (
        apply_quality_rules(docs, QualityRules(min_words=1)).where("doc_id = 1").first()
    )
    assert row.kept
    assert row.char_distance > 0.5


@pytest.mark.parametrize(
    ("left", "right", "distance"),
    [
        ([0.5, 0.5], [0.5, 0.5], 0),
        ([1.0, 0.0], [0.0, 1.0], 1),
        ([1.0, 0.0], [0.5, 0.5], math.sqrt(1.5 - 0.75 * math.log2(3))),
    ],
)
def test_jensen_shannon_distance_matches_known_values(spark, left, right, distance):
    assert_rows_equal(
        spark.range(1).select(jensen_shannon_distance(F.lit(left), F.lit(right))),
        [(distance,)],
    )


def test_falls_back_to_base_rules_without_reference_distributions(spark, no_docs):
    assert apply_quality_rules(no_docs).isEmpty()
    scored = apply_quality_rules(documents(spark, [(1, generate_prose(80)), (2, None)]))
    assert_rows_equal(
        scored.select("doc_id", "kept", "nearest_lang"),
        [(1, True, None), (2, False, None)],
    )


def test_job_agrees_with_labels_without_python_udfs(spark, sample_dir):
    labels = read_sample_column(sample_dir, "labels", "doc_id", "quality")
    scored = jobs.divergence_quality(spark, sample_dir).where("n_words >= 50")
    matches = [
        row.kept == labels[row.doc_id]
        for row in scored.collect()
        if row.doc_id in labels
    ]
    assert sum(matches) / len(matches) > 0.98
    assert not re.search("Python|Pandas|Arrow", physical_plan(scored))
