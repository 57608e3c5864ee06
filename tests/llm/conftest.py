import pytest

from scholarlake.session import run_folder


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts (ids from 0) with columns that operators might clash with."""

    def build(texts, **columns):
        rows = [(i, t, "x", i, *(c[i] for c in columns.values())) for i, t in enumerate(texts)]
        names = "".join(f", {n} string" for n in columns)
        return spark.createDataFrame(rows, f"doc_id long, text string, label string, n long{names}").repartition(3)

    return build


@pytest.fixture
def folder(spark):
    return run_folder(spark, "test")
