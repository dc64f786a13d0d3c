"""Cells as they were before corrections, and repaired area codes: against SQL and on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from table_rows import assert_same_rows, data_dir, duck
from vitalis.plans import audit as A
from vitalis.plans import audit_sql as AS
from vitalis.sources.tables import AREAS_SCHEMA, CORRECTIONS_SCHEMA, VITAL_RECORDS_SCHEMA

CASES = {
    "cells_as_of": (A.cells_as_of, AS.CELLS_AS_OF_SQL),
    "area_code_repair": (A.area_code_repair, AS.AREA_CODE_REPAIR_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_equivalent_sql(spark, name, folder):
    query, sql = CASES[name]
    result, expected = query(spark, data_dir(folder)), duck(data_dir(folder)).execute(sql)
    assert result.columns == [d[0] for d in expected.description]
    assert_same_rows(result.collect(), expected.fetchall())


def _day(n):
    return dt.datetime(2020, 1, n)


def test_a_correction_sees_only_earlier_writes(spark, scratch):
    cell = ("A", "2000", "R", "F")
    records = [(1, 1, *cell, "70", "n/a", _day(1)), (2, 1, *cell, "71", "900", _day(3)), (3, 1, *cell, "n/a", "1", _day(4)),
               (9, 1, *cell, "99", "1", _day(9)), (4, 1, "B", "2000", "R", "F", "50", "1", _day(1))]
    cell = ("A", 2000, "R", "F")
    fixes = [(1, *cell, None, 800.0, _day(2), None), (1, *cell, None, 800.0, _day(2), None), (2, *cell, 72.0, None, _day(3), None),
             (3, *cell, None, None, _day(3), None), (4, *cell, None, None, _day(5), None), (5, "C", 2000, "R", "F", 1.0, 1.0, _day(5), None),
             (6, *cell, 60.0, 6.0, _day(1), None)]
    spark.createDataFrame(records, VITAL_RECORDS_SCHEMA).write.parquet(f"{scratch}/vital_records.parquet")
    spark.createDataFrame(fixes, CORRECTIONS_SCHEMA).write.parquet(f"{scratch}/corrections.parquet")
    assert_same_rows(A.cells_as_of(spark, scratch).collect(), [
        (1, 60.0, 6.0, _day(1)), (2, 60.0, 800.0, _day(2)), (3, 60.0, 800.0, _day(2)), (4, 72.0, 900.0, _day(3)), (5, None, None, None), (6, None, None, None),
    ])


def test_typing_errors_of_every_kind_are_traced(spark, scratch):
    registry = [(code, "a", None, 1, 1900) for code in ("AB12", "AB13", "é9", "Q")]
    spark.createDataFrame(registry, AREAS_SCHEMA).write.parquet(f"{scratch}/areas.parquet")
    typed = ["AB1", "AB122", "BA12", "e9", "é99", "ab12", "Q", "Q", "", "AB14", "AB14"]
    rows = [(i, 1, code, *[None] * 6) for i, code in enumerate(typed)]
    spark.createDataFrame(rows, VITAL_RECORDS_SCHEMA).write.parquet(f"{scratch}/vital_records.parquet")
    found = {r.typed_code: tuple(r)[1:] for r in A.area_code_repair(spark, scratch).collect()}
    expected = {"AB1": (None, 2, 1), "AB122": ("AB12", 1, 1), "BA12": (None, 0, 1), "e9": ("é9", 1, 1), "é99": ("é9", 1, 1), "ab12": (None, 0, 1),
                "": ("Q", 1, 1), "AB14": (None, 2, 2), "AB1X": (None, 2, 0), "AX12": ("AB12", 1, 0), "é": (None, 2, 0), "X": ("Q", 1, 0)}
    assert {code: found[code] for code in expected} == expected
    assert "Q" not in found and len(found) == len(set(found))
