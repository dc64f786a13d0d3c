"""A table builder for small documents."""

import pytest


@pytest.fixture
def table(spark):
    """Documents from texts, with ids from 0 and columns whose names the operators use themselves."""

    def build(texts, **columns):
        names = ["id", "at", "row", "source", "size"]
        rows = [(i, text, *(values[i] for values in columns.values()), *names) for i, text in enumerate(texts)]
        schema = "doc_id long, text string" + "".join(f", {c} string" for c in [*columns, *names])
        return spark.createDataFrame(rows, schema)

    return build
