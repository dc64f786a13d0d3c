"""Adjusted area means against a direct solver, and forecasts on trends written by hand and on held-back years."""

from __future__ import annotations

import numpy as np
import pytest

from table_rows import assert_same_rows, data_dir
from vitalis.plans.comparison import _cells, area_comparison, life_forecast
from vitalis.sources.tables import AREAS_SCHEMA, VITAL_RECORDS_SCHEMA


def _tables(spark, base, codes, rows):
    """Write areas and records made up for the test, given as (area, year, race, sex, life, rate)."""
    spark.createDataFrame([(c, c, None, None, 1900) for c in codes], AREAS_SCHEMA).write.parquet(f"{base}/areas.parquet")
    data = [(i, 1, *row, None) for i, row in enumerate(rows)]
    spark.createDataFrame(data, VITAL_RECORDS_SCHEMA).write.parquet(f"{base}/vital_records.parquet")


def _solved(cells):
    """Adjusted means from one dense least-squares problem, a row per cell and one per area for the penalty."""
    columns = {}
    for c in cells:
        for key in (("year", c.year), ("group", c.race, c.sex), ("area", c.area_code)):
            columns.setdefault(key, len(columns))
    own = [(key, i) for key, i in columns.items() if key[0] == "area"]
    left, right = np.zeros((len(cells) + len(own), len(columns))), np.zeros(len(cells) + len(own))
    mean = sum(c.life for c in cells) / sum(c.n for c in cells)
    for row, c in enumerate(cells):
        weight = np.sqrt(c.n)
        for key in (("year", c.year), ("group", c.race, c.sex), ("area", c.area_code)):
            left[row, columns[key]] = weight
        right[row] = weight * (c.life / c.n - mean)
    for row, (_, i) in enumerate(own, len(cells)):
        left[row, i] = 1
    effects = np.linalg.lstsq(left, right)[0]
    return {key[1]: mean + effects[i] for key, i in own}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_adjusted_means_are_the_exact_solution(spark, folder):
    rows = area_comparison(spark, data_dir(folder)).collect()
    expected = _solved(_cells(spark, data_dir(folder)).collect())
    assert {r.area_code: r.adjusted_life for r in rows} == pytest.approx(expected, rel=1e-6)


def test_an_area_that_sent_only_early_years_is_not_worse(spark, scratch):
    rows = [("A", str(y), "R", "F", str(40 + y - 1900), None) for y in range(1900, 1930)] * 20
    rows += [("B", str(y), " r", "female", str(40 + y - 1900), None) for y in range(1900, 1910)] * 20
    _tables(spark, scratch, ["A", "B", "C"], rows + [("X", "1900", "R", "F", "1", None), ("A", "1900", None, "F", "1", None)])
    mean = (600 * 54.5 + 200 * 44.5) / 800
    assert_same_rows(area_comparison(spark, scratch).collect(), [("A", 600, 54.5, mean), ("B", 200, 44.5, mean)])


def test_a_steady_trend_goes_on(spark, scratch):
    rows = [("A", str(y), "R", "F", str(50 + (y - 1900) / 4), None) for y in range(1900, 1951)]
    _tables(spark, scratch, ["A"], [*rows, ("A", "1945", "S", "F", "60", None)])
    found = {(r.race, r.year): (r.mean_life, r.forecast) for r in life_forecast(spark, scratch).collect()}
    assert len(found) == 40
    for year in range(1941, 1961):
        life = 50 + (year - 1900) / 4
        assert found["r", year] == (life if year <= 1950 else None, pytest.approx(life))
    assert found["s", 1945] == (60.0, pytest.approx(61.25)) and found["s", 1955][1] == pytest.approx(60)


def test_without_records_there_are_no_rows(spark, scratch):
    _tables(spark, scratch, ["A"], [("A", "x", "R", "F", "60", None)])
    assert area_comparison(spark, scratch).collect() == [] and life_forecast(spark, scratch).collect() == []


def test_forecasts_beat_the_mean_of_the_years_before(spark):
    cells = _cells(spark, data_dir("sf0.01")).collect()
    last = max(c.year for c in cells)
    before = {}
    for c in cells:
        if last - 19 <= c.year <= last - 10:
            n, life = before.get((c.race, c.sex), (0, 0.0))
            before[c.race, c.sex] = n + c.n, life + c.life
    rows = [r for r in life_forecast(spark, data_dir("sf0.01")).collect() if r.mean_life is not None and (r.race, r.sex) in before]
    own = np.mean([abs(r.forecast - r.mean_life) for r in rows])
    plain = np.mean([abs(before[r.race, r.sex][1] / before[r.race, r.sex][0] - r.mean_life) for r in rows])
    assert own <= 0.8 * plain
