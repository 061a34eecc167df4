import pytest


@pytest.fixture()
def documents(spark):
    """Makes a documents table from (doc_id, text, ...) rows, with a column whose
    name an operator might use itself."""

    def make(rows, columns="doc_id bigint, text string"):
        return spark.createDataFrame([(*r, "extra") for r in rows], columns + ", row string")

    return make
