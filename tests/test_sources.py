"""The declared table schemas, which streams rely on, match the delivered tables."""

from __future__ import annotations

import pytest

from table_rows import data_dir
from vitalis.functions import is_number
from vitalis.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_declared_schema_matches_the_table(spark, folder, name):
    declared = spark.createDataFrame([], SCHEMAS[name]).schema
    actual = read_table(spark, data_dir(folder), name).schema
    assert [(f.name, f.dataType) for f in actual.fields] == [
        (f.name, f.dataType) for f in declared.fields
    ]


def test_a_line_separator_after_a_number_is_no_number(spark):
    texts = [("78",), ("78\u0085",), ("78\u2028",)]
    rows = spark.createDataFrame(texts, "text string").select(is_number("text")).collect()
    assert [r[0] for r in rows] == [True, False, False]
