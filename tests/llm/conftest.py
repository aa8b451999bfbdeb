"""Small document tables made up for the tests."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def make_docs(spark):
    """Documents from texts (ids 0, 1, ...) or from (id, text) pairs."""
    def make(texts, extra=()):
        rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        return spark.createDataFrame(
            [(i, t, "en", f"src{(i or 0) % 3}", len(t or "")) for i, t in rows], SCHEMA).repartition(3)
    return make


@pytest.fixture
def odd_texts():
    """Empty, blank, missing, repeated, very long and non-ASCII texts."""
    return [None, "", " \n\t ", "same text here", "same  text\nhere", "same text here", "a", "é" * 50,
            "word " * 30000, "日本語 テキスト 🙂 ok", "x y", "the end"]
