from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import table

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score held_out language contamination secrets pii spans key _key digest node size ids role"
    " original found base host article rank length text_digest"
).split()


@pytest.fixture
def make_docs(spark):
    """Build a DataFrame from texts or ``(doc_id, text)`` rows, adding conflicting column names."""

    def build_docs(rows, schema="doc_id long, text string"):
        rows = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        docs = table(spark, rows, schema)
        extra_columns = {
            name: F.lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in docs.columns
        }
        return docs.withColumns(extra_columns)

    return build_docs
