"""Shared DataFrame fixtures for the corpus tests."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture
def odd_docs(spark):
    """Edge-case documents: nulls in every column, a duplicate row, and empty, very long and unusual texts."""
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
