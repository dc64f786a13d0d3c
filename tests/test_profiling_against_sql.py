"""Every profiling query against its equivalent SQL, on the regular tables and on the dirty copy."""

from __future__ import annotations

import pytest

from table_rows import assert_same_rows, data_dir, duck
from vitalis.plans import profiling as P
from vitalis.plans import profiling_sql as S

CASES = {
    "row_counts": (P.row_counts, S.ROW_COUNTS_SQL),
    "describe_measures": (P.describe_measures, S.DESCRIBE_MEASURES_SQL),
    "sigma_bounds": (P.sigma_bounds, S.SIGMA_BOUNDS_SQL),
    "yearly_means": (P.yearly_means, S.YEARLY_MEANS_SQL),
    "yearly_mean_range": (P.yearly_mean_range, S.YEARLY_MEAN_RANGE_SQL),
    "first_years_preview": (P.first_years_preview, S.FIRST_YEARS_PREVIEW_SQL),
    "yearly_line_series": (P.yearly_line_series, S.YEARLY_LINE_SERIES_SQL),
    "yearly_stats_by_group": (P.yearly_stats_by_group, S.YEARLY_STATS_BY_GROUP_SQL),
    "mean_life_by_race": (P.mean_life_by_race, S.MEAN_LIFE_BY_RACE_SQL),
    "mean_life_by_sex": (P.mean_life_by_sex, S.MEAN_LIFE_BY_SEX_SQL),
    "mean_life_by_race_sex": (P.mean_life_by_race_sex, S.MEAN_LIFE_BY_RACE_SEX_SQL),
    "mean_rate_by_race": (P.mean_rate_by_race, S.MEAN_RATE_BY_RACE_SQL),
    "mean_rate_by_sex": (P.mean_rate_by_sex, S.MEAN_RATE_BY_SEX_SQL),
    "mean_rate_by_race_sex": (P.mean_rate_by_race_sex, S.MEAN_RATE_BY_RACE_SEX_SQL),
    "std_life_by_race": (P.std_life_by_race, S.STD_LIFE_BY_RACE_SQL),
    "std_life_by_sex": (P.std_life_by_sex, S.STD_LIFE_BY_SEX_SQL),
    "std_life_by_race_sex": (P.std_life_by_race_sex, S.STD_LIFE_BY_RACE_SEX_SQL),
    "std_rate_by_race": (P.std_rate_by_race, S.STD_RATE_BY_RACE_SQL),
    "std_rate_by_sex": (P.std_rate_by_sex, S.STD_RATE_BY_SEX_SQL),
    "std_rate_by_race_sex": (P.std_rate_by_race_sex, S.STD_RATE_BY_RACE_SEX_SQL),
    "grouped_statistics": (P.grouped_statistics, S.GROUPED_STATISTICS_SQL),
    "life_bar_matrix": (P.life_bar_matrix, S.LIFE_BAR_MATRIX_SQL),
    "rate_bar_matrix": (P.rate_bar_matrix, S.RATE_BAR_MATRIX_SQL),
    "low_outliers": (P.low_outliers, S.LOW_OUTLIERS_SQL),
    "high_rate_outliers": (P.high_rate_outliers, S.HIGH_RATE_OUTLIERS_SQL),
    "outlier_describe": (P.outlier_describe, S.OUTLIER_DESCRIBE_SQL),
    "outlier_share_by_race": (P.outlier_share_by_race, S.OUTLIER_SHARE_BY_RACE_SQL),
    "outlier_share_by_sex": (P.outlier_share_by_sex, S.OUTLIER_SHARE_BY_SEX_SQL),
    "outlier_share_by_race_sex": (P.outlier_share_by_race_sex, S.OUTLIER_SHARE_BY_RACE_SEX_SQL),
    "outliers_by_year": (P.outliers_by_year, S.OUTLIERS_BY_YEAR_SQL),
    "group_sigma_outliers": (P.group_sigma_outliers, S.GROUP_SIGMA_OUTLIERS_SQL),
    "cleaned_category_means": (P.cleaned_category_means, S.CLEANED_CATEGORY_MEANS_SQL),
    "sex_code_mapping": (P.sex_code_mapping, S.SEX_CODE_MAPPING_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_equivalent_sql(spark, name, folder):
    query, sql = CASES[name]
    base = data_dir(folder)
    result = query(spark, base)
    con = duck(base)
    expected = con.execute(sql)
    expected_cols = [d[0] for d in expected.description]
    assert result.columns == expected_cols
    assert_same_rows(result.collect(), expected.fetchall())
