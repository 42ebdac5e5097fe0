import pytest


@pytest.fixture
def documents(spark):
    """Builds ``documents`` rows from (doc_id, text, source)."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return build
