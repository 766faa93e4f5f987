"""Small invented documents for the tests of the training-data jobs."""

from __future__ import annotations

import pytest

from llm_texts import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Build a documents table; with ``clash`` it has extra columns whose
    names the jobs use inside."""

    def make(texts, clash=False):
        rows = [(i, t, "en", None if i % 7 == 3 else f"s{i % 3}", None) for i, t in texts]
        docs = spark.createDataFrame(rows, SCHEMA)
        if clash:
            names = ["row", "node", "chunks", "_order", "_text", "size", "taken", "bucket", "id", "sha", "removed_chunks"]
            for name in names:
                docs = docs.selectExpr("*", f"'x' AS `{name}`")
        return docs

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank and very long texts, and repeated rows."""
    long = prose(1, 30_000)
    return [(1, None), (2, ""), (3, " \n\t"), (4, long), (5, long), (6, "one"), (7, prose(2, 80)), (7, prose(2, 80)), (9, None)]
