import pytest

DOCS = "doc_id long, text string, note string"


@pytest.fixture(scope="session")
def docs(spark):
    """Makes a documents table of (doc_id, text) rows with a column that operators don't know."""
    return lambda rows: spark.createDataFrame([(*row, "kept") for row in rows], DOCS)
