"""Small corpus fixtures for testing the corpus operators. All text is synthetic."""

from __future__ import annotations

import pytest

from tablecast.sources.literals import literal_table
from tests.llm.corpora import DOCUMENT_SCHEMA, edge_case_rows


@pytest.fixture(scope="package")
def odd_docs(spark):
    """Return regular and edge-case documents spread across multiple partitions."""
    return literal_table(spark, edge_case_rows(), DOCUMENT_SCHEMA).repartition(3)


@pytest.fixture(scope="package")
def no_docs(spark):
    return literal_table(spark, [], DOCUMENT_SCHEMA)
