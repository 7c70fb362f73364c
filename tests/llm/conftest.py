import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A table of (doc_id, text, source) rows with one more column, named as operators name things."""

    def make(rows):
        return spark.createDataFrame([(*row, "kept") for row in rows], "doc_id long, text string, source string, spans string")

    return make
