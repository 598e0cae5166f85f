"""Small hand-made tables, with the odd rows that every operator has to take."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, score double, n int"


@pytest.fixture
def docs_of(spark):
    """A documents table from {doc_id: text} or pairs; two more columns carry names that operators use too."""

    def build(texts):
        pairs = texts.items() if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, t, 0.5, 1) for i, t in pairs], DOCS)

    return build


