"""Equivalent DuckDB SQL for the regression feature queries, over the delivered tables.

Each constant states what the query of the same name in
``vitalis.plans.regression`` returns. The fitted coefficients have no SQL
form here; the tests check them against a direct solution of the same
elastic-net problem instead.
"""

from vitalis.plans.profiling_sql import _number

REGRESSION_ROWS_CTE = f"""parsed AS (
  SELECT record_id, {_number('year')} AS year, {_number('death_rate')} AS death_rate,
         {_number('life_expectancy')} AS label, race, sex
  FROM vital_records
),
r AS (
  SELECT * FROM parsed
  WHERE year IS NOT NULL AND NOT isnan(year) AND death_rate IS NOT NULL AND NOT isnan(death_rate)
    AND label IS NOT NULL AND NOT isnan(label) AND race IS NOT NULL AND sex IS NOT NULL
),
dict AS (
  SELECT column_name, value,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS DOUBLE)
           AS idx,
         rows
  FROM (SELECT 'sex' AS column_name, sex AS value, count(*) AS rows FROM r GROUP BY sex
        UNION ALL
        SELECT 'race', race, count(*) FROM r GROUP BY race)
),
indexed AS (
  SELECT r.*, s.idx AS sex_index, g.idx AS race_index
  FROM r
  JOIN dict s ON s.column_name = 'sex' AND s.value = r.sex
  JOIN dict g ON g.column_name = 'race' AND g.value = r.race
)"""

CATEGORY_INDEX_SQL = f"""WITH {REGRESSION_ROWS_CTE}
SELECT column_name, value, idx, rows FROM dict"""

FEATURE_VECTORS_SQL = f"""WITH {REGRESSION_ROWS_CTE}
SELECT record_id, label,
       [CAST(year AS DOUBLE), CAST(death_rate AS DOUBLE), sex_index, race_index] AS features
FROM indexed"""

NORMALIZED_FEATURES_SQL = f"""WITH {REGRESSION_ROWS_CTE},
v AS (
  SELECT record_id, label, CAST(year AS DOUBLE) AS x1, CAST(death_rate AS DOUBLE) AS x2,
         sex_index AS x3, race_index AS x4
  FROM indexed
),
n AS (SELECT *, sqrt(x1 * x1 + x2 * x2 + x3 * x3 + x4 * x4) AS norm FROM v)
SELECT record_id, label,
       CASE WHEN norm = 0 THEN [x1, x2, x3, x4]
            ELSE [x1 / norm, x2 / norm, x3 / norm, x4 / norm] END AS norm_features
FROM n"""

KEYED_SPLIT_SQL = f"""WITH {REGRESSION_ROWS_CTE}
SELECT record_id, substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) < 'b3333333' AS is_train
FROM r"""

SPLIT_COUNTS_SQL = f"""WITH {REGRESSION_ROWS_CTE},
s AS (SELECT substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) < 'b3333333' AS is_train FROM r)
SELECT count(*) AS total_rows, count(*) FILTER (WHERE is_train) AS train_rows,
       count(*) FILTER (WHERE NOT is_train) AS test_rows
FROM s"""
