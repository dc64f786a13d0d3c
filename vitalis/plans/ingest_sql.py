"""Equivalent DuckDB SQL for the ingest queries, over the delivered tables.

Each constant states what the query of the same name in ``vitalis.plans.ingest``
returns. Delimited lines are split with a field pattern (a double-quoted
field, or a run of non-commas), which is exact for files whose fields hold no
quote characters or line breaks.
"""

from vitalis.plans.profiling_sql import (
    _DECIMAL,
    _WHOLE,
    _WS,
    CLEAN_RECORDS_SQL,
    TYPED_RECORDS_CTE,
    _number,
    _whole,
)

__all__ = ["CLEAN_RECORDS_SQL"]

RECORD_VALIDATION_SQL = f"""SELECT record_id,
       len(reasons) = 0 AS valid,
       reasons
FROM (
  SELECT record_id,
         list_filter([
           CASE WHEN area_code NOT IN (SELECT area_code FROM areas) THEN 'unknown_area' END,
           CASE WHEN year IS NULL OR NOT regexp_full_match(trim(year, {_WS}), '{_WHOLE}')
                THEN 'bad_year' END,
           CASE WHEN life_expectancy IS NULL
                  OR NOT regexp_full_match(trim(life_expectancy, {_WS}), '{_DECIMAL}')
                THEN 'bad_life' END,
           CASE WHEN death_rate IS NULL
                  OR NOT regexp_full_match(trim(death_rate, {_WS}), '{_DECIMAL}')
                THEN 'bad_rate' END,
           CASE WHEN race IS NULL THEN 'missing_race' END,
           CASE WHEN sex IS NULL THEN 'missing_sex' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM vital_records
)"""

# Lines split into fields; a field is a quoted run or a run of non-commas.
PARSED_LINES_CTE = """line_fields AS (
  SELECT file_id, line_no,
         list_transform(
           regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
           lambda f: CASE WHEN f = '' OR f = '""' THEN NULL
                     WHEN f LIKE '"%"' THEN f[2:-2]
                     ELSE f END
         ) AS fields
  FROM csv_lines
),
headers AS (
  SELECT file_id,
         list_position(fields, 'Year') AS p_year,
         list_position(fields, 'Race') AS p_race,
         list_position(fields, 'Sex') AS p_sex,
         list_position(fields, 'Average Life Expectancy (Years)') AS p_life,
         list_position(fields, 'Age-adjusted Death Rate') AS p_rate
  FROM line_fields WHERE line_no = 1
),
ingested AS (
  SELECT d.file_id, d.line_no,
         CASE WHEN h.p_year > 0 THEN d.fields[h.p_year] END AS year,
         CASE WHEN h.p_race > 0 THEN d.fields[h.p_race] END AS race,
         CASE WHEN h.p_sex > 0 THEN d.fields[h.p_sex] END AS sex,
         CASE WHEN h.p_life > 0 THEN d.fields[h.p_life] END AS life_expectancy,
         CASE WHEN h.p_rate > 0 THEN d.fields[h.p_rate] END AS death_rate
  FROM line_fields d
  JOIN csv_lines l ON l.file_id = d.file_id AND l.line_no = d.line_no
  LEFT JOIN headers h ON h.file_id = d.file_id
  WHERE d.line_no > 1 AND length(l.line) > 0
)"""

CSV_FILE_INGEST_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_id, line_no, year, race, sex, life_expectancy, death_rate FROM ingested"""

CSV_YEARLY_MEANS_SQL = f"""WITH {PARSED_LINES_CTE},
typed AS (
  SELECT {_whole('year')} AS year, {_number('life_expectancy')} AS life,
         {_number('death_rate')} AS rate
  FROM ingested
)
SELECT year, CAST(avg(rate) AS FLOAT) AS mean_rate, CAST(avg(life) AS FLOAT) AS mean_life
FROM typed WHERE life IS NOT NULL GROUP BY year ORDER BY year NULLS FIRST"""

CORRECTIONS_UPSERT_SQL = f"""WITH {TYPED_RECORDS_CTE},
w AS (
  SELECT area_code, year, race, sex, CAST(life_expectancy AS DOUBLE) AS life,
         CAST(death_rate AS DOUBLE) AS rate, received_at AS ts, 0 AS kind, record_id AS id
  FROM typed WHERE life_expectancy IS NOT NULL
  UNION ALL
  SELECT area_code, year, race, sex, life_expectancy, death_rate, corrected_at, 1, correction_id
  FROM corrections
),
c AS (
  SELECT area_code, year, race, sex,
         first(life ORDER BY ts DESC, kind DESC, id DESC) FILTER (WHERE life IS NOT NULL)
           AS life_expectancy,
         first(rate ORDER BY ts DESC, kind DESC, id DESC) FILTER (WHERE rate IS NOT NULL)
           AS death_rate,
         max(ts) AS updated_at
  FROM w GROUP BY area_code, year, race, sex
)
SELECT * FROM c WHERE life_expectancy IS NOT NULL"""

CORRECTED_YEARLY_MEANS_SQL = f"""WITH cells AS ({CORRECTIONS_UPSERT_SQL})
SELECT year, count(*) AS cells, CAST(avg(death_rate) AS FLOAT) AS mean_rate,
       CAST(avg(life_expectancy) AS FLOAT) AS mean_life
FROM cells GROUP BY year ORDER BY year NULLS FIRST"""
