from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Builds a table of documents from texts; ids count from 0."""
    def build(*rows, first: int = 0):
        data = [(first + i, t, "en", "made up", len(t or "")) for i, t in enumerate(rows)]
        return spark.createDataFrame(data, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    return build
