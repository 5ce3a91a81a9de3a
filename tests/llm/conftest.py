"""Small document tables. Their texts, personal data and errors are made up for the tests."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part string, id int"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts (or (doc_id, text) pairs), with extra columns whose names operators use."""
    def build(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", None, None, "extra", 1) for i, t in rows], SCHEMA)
    return build
