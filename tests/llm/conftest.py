import pytest


@pytest.fixture()
def documents(spark):
    """Build a documents table from rows (doc_id, text[, source[, lang]])."""
    def build(rows):
        full = [(r + (None,) * (4 - len(r))) for r in rows]
        return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t)) for i, t, source, lang in full],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return build
