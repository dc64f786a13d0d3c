"""Physical plans: no Python in the hot path, one scan where one is promised, pruned reads."""

from __future__ import annotations

import re

import pytest

from table_rows import data_dir
from vitalis.plans import profiling, quality, regression


def plan_text(df, executed: bool = False) -> str:
    if executed:
        df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_QUERIES = [
    profiling.row_counts, profiling.describe_measures, profiling.yearly_means,
    profiling.grouped_statistics, profiling.mean_life_by_race, profiling.std_rate_by_race_sex,
    profiling.low_outliers, profiling.outlier_share_by_race, profiling.outliers_by_year,
    profiling.life_bar_matrix, profiling.yearly_line_series, quality.category_inventory,
    quality.unparsable_value_counts, quality.duplicate_rows_report, quality.approx_distinct_cells,
    quality.area_summary, quality.submission_reconciliation, quality.late_arrivals,
    regression.category_index, regression.keyed_split,
    regression.normalized_features,
]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda q: q.__name__)
def test_no_python_udf_in_plan(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", text)


def test_grouped_statistics_scan_once(spark):
    text = plan_text(profiling.grouped_statistics(spark, data_dir("sf0.001")))
    assert text.count("Scan parquet") == 1
    assert "Expand" in text


def test_grouped_query_reads_only_needed_columns(spark):
    text = plan_text(profiling.mean_life_by_race(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas
    assert all(set(s.split(",")) == {"race:string", "life_expectancy:string"} for s in schemas)


def test_global_cutoffs_are_one_subquery(spark):
    text = plan_text(profiling.outliers_by_year(spark, data_dir("sf0.001")), executed=True)
    final = text.split("== Initial Plan ==")[0]
    computed = set(re.findall(r"(?<!ReusedSubquery )Subquery (subquery#\d+)", final))
    assert len(computed) == 1


def test_missing_life_expectancy_is_skipped_by_the_scan(spark):
    text = plan_text(profiling.mean_life_by_race(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(life_expectancy)]" in text
