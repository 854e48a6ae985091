"""Tables for the corpus operators, built by each test."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts or (doc_id, text) pairs, all invented here."""
    def make(rows, **columns):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        names = list(columns)
        data = [(*r, *(columns[c][i] for c in names)) for i, r in enumerate(rows)]
        return spark.createDataFrame(data, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in names)]))
    return make
