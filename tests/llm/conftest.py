"""Small tables of documents with odd rows."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (text, source) pairs or texts; ids count from 0."""

    def make(rows, schema=SCHEMA):
        full = [(n, *(r if isinstance(r, tuple) else (r, "web"))) for n, r in enumerate(rows)]
        return spark.createDataFrame([(n, t, None, s, len(t or "")) for n, t, s in full], schema)

    return make
