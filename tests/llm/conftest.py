"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_ROWS

# Intermediate and output column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = "key _key _found id node size hash words tokens start label score selected n_items labels piece_ids a.b"


@pytest.fixture(scope="session")
def odd_docs(table):
    """Return null, empty, whitespace-only, very long and duplicate documents, with conflicting column names."""
    extra_columns = CONFLICTING_COLUMNS.split()
    schema = ", ".join([DOCS_SCHEMA, *(f"`{name}` string" for name in extra_columns)])
    return table(schema, *[(*row, *extra_columns) for row in EDGE_CASE_ROWS])


@pytest.fixture(scope="session")
def no_docs(table):
    """Return an empty DataFrame with the document schema."""
    return table(DOCS_SCHEMA)
