import pytest


@pytest.fixture
def texts(spark):
    """Documents with a doc_id and a text, and columns whose names the operators also use."""

    def make(rows, extra=False):
        if extra:
            rows = [(*r, -1, "x") for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string" + ", start long, ids string" * extra)

    return make
