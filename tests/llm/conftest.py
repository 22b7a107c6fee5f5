import pytest


@pytest.fixture
def documents(spark):
    """Make a table of documents from (id, text) pairs; language and source can follow."""
    def make(rows):
        return spark.createDataFrame([(*r, *("en", "a")[len(r) - 2 :]) for r in rows], "doc_id long, text string, lang string, source string")

    return make
