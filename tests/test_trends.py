"""Population-weighted trends and mortality shocks, against SQL and on rows worked out by hand."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from table_rows import assert_same_rows, data_dir, duck
from vitalis.operators.segments import best_periods
from vitalis.plans import trends as T
from vitalis.plans import trends_sql as TS
from vitalis.sources.tables import AREAS_SCHEMA, VITAL_RECORDS_SCHEMA

CASES = {
    "population_weighted_trend": (T.population_weighted_trend, TS.POPULATION_WEIGHTED_TREND_SQL),
    "mortality_shocks": (T.mortality_shocks, TS.MORTALITY_SHOCKS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_equivalent_sql(spark, name, folder):
    query, sql = CASES[name]
    result, expected = query(spark, data_dir(folder)), duck(data_dir(folder)).execute(sql)
    assert result.columns == [d[0] for d in expected.description]
    assert_same_rows(result.collect(), expected.fetchall())


def _records(spark, base, rows):
    """Write records made up for the test, given as (area, year, race, sex, life, rate)."""
    data = [(i, 1, *row, None) for i, row in enumerate(rows)]
    spark.createDataFrame(data, VITAL_RECORDS_SCHEMA).write.parquet(f"{base}/vital_records.parquet")


def test_areas_weigh_by_population_and_not_by_records(spark, scratch):
    registry = [("A", "a", "North", 300, 1900), ("B", "b", "North", 100, 1900), ("C", "c", None, 100, 1900),
                ("D", "d", "North", 0, 1900), ("E", "e", "North", None, 1900)]
    spark.createDataFrame(registry, AREAS_SCHEMA).write.parquet(f"{scratch}/areas.parquet")
    _records(spark, scratch, [
        ("A", "2000", "R", "F", "80", "n/a"), ("B", "2000", "R", "F", "70", "900"), ("B", " 2000", "R", "M", "74", "700"),
        ("B", "2000", "R", "M", "72", None), ("C", "2000", "R", "F", "60", None), ("D", "2000", "R", "F", "10", "1"),
        ("E", "2000", "R", "F", "10", "1"), ("X", "2000", "R", "F", "10", "1"), ("A", "2OOO", "R", "F", "10", "1"),
    ])
    assert_same_rows(T.population_weighted_trend(spark, scratch).collect(), [
        ("region", "North", 2000, 2, 78.0, 800.0), ("region", None, 2000, 1, 60.0, None), ("all", None, 2000, 3, 74.4, 800.0),
    ])


def test_a_sudden_fall_is_found_on_a_rising_trend(spark, scratch):
    life = {year: 50 + (year - 1900) / 2 for year in range(1900, 1931)}
    life[1918] -= 12
    spellings = [("Rivière", "F"), ("rivière ", "female")]
    rows = [("A", str(year), *spellings[year % 2], str(value), None) for year, value in life.items()]
    rows += [("A", "1918", None, None, "20", None), ("A", "1919", "Rivière", "F", "NaN", None)]
    _records(spark, scratch, rows)
    assert_same_rows(T.mortality_shocks(spark, scratch).collect(), [("rivière", "female", 1918, 47.0, 59.0, 12.0)])


def _error(x, y):
    return float(((y - np.polyval(np.polyfit(x - x.mean(), y, 1), x - x.mean())) ** 2).sum())


@pytest.mark.parametrize("seed", range(20))
def test_the_split_is_the_best_of_all(seed):
    draw = np.random.default_rng(seed)
    n = int(draw.integers(3, 22))
    x = np.sort(draw.choice(np.arange(1900, 1950), n, replace=False)).astype(float)
    y = 60 + np.abs(x - draw.integers(1900, 1950)) * 0.5 + draw.normal(0, draw.choice([0, 0.05, 2]), n)
    scores = {}
    for k in range(n // 5):
        for breaks in itertools.combinations(range(5, n - 4), k):
            borders = [0, *breaks, n]
            if min(np.diff(borders)) >= 5:
                error = sum(_error(x[a:b], y[a:b]) for a, b in itertools.pairwise(borders))
                scores[tuple(borders)] = n * np.log(max(error / n, 1e-6)) + 3 * (k + 1) * np.log(n)
    found = best_periods(x, y)
    if n < 5:
        assert found == []
        return
    borders = (0, *(last + 1 for _, last in found))
    assert scores[borders] == pytest.approx(min(scores.values()), abs=1e-6)


def test_a_turning_point_is_dated(spark, scratch):
    life = {year: 50 + (year - 1900) / 2 if year < 1920 else 58 - (year - 1920) / 4 for year in range(1900, 1940) if year != 1910}
    rows = [("A", str(year), ["Hill", " hill"][year % 2], "F", str(value), None) for year, value in life.items()]
    _records(spark, scratch, rows + [("A", str(year), None, None, "50", None) for year in range(1900, 1904)])
    assert_same_rows(T.trend_breaks(spark, scratch).collect(), [("hill", "female", 1900, 1919, 50.0, 59.5), ("hill", "female", 1920, 1939, 58.0, 53.25)])
