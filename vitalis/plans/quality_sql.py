"""Equivalent DuckDB SQL for the quality and delivery queries, over the delivered tables.

Each constant states what the query of the same name in ``vitalis.plans.quality``
returns; the tests run both and compare. The distinct-cell estimate has no
exact SQL form and is checked against an exact count instead.
"""

from vitalis.plans.profiling_sql import CLEAN_RECORDS_CTE, _DECIMAL, _WHOLE, _WS, _number

CATEGORY_INVENTORY_SQL = """SELECT 'race' AS column_name, race AS value, count(*) AS rows
FROM vital_records GROUP BY race
UNION ALL
SELECT 'sex', sex, count(*) FROM vital_records GROUP BY sex"""


def _quality(c: str, pattern: str) -> str:
    ok = f"regexp_full_match(trim({c}, {_WS}), '{pattern}')"
    return f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_values,
       count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {ok}) AS unparsable,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {ok}) AS parsed
FROM vital_records"""


UNPARSABLE_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    [
        _quality("year", _WHOLE),
        _quality("life_expectancy", _DECIMAL),
        _quality("death_rate", _DECIMAL),
    ]
)

DUPLICATE_ROWS_REPORT_SQL = """SELECT record_id, min(file_id) AS file_id, count(*) AS copies
FROM vital_records GROUP BY record_id HAVING count(*) > 1"""

AREA_SUMMARY_SQL = f"""WITH t AS (
  SELECT area_code, {_number('life_expectancy')} AS life, {_number('death_rate')} AS rate
  FROM vital_records
)
SELECT area_code, count(*) AS total_rows, count(life) AS clean_rows,
       avg(life) AS mean_life, avg(CASE WHEN life IS NOT NULL THEN rate END) AS mean_rate,
       area_code IN (SELECT area_code FROM areas) AS registered
FROM t GROUP BY area_code"""

SUBMISSION_RECONCILIATION_SQL = """WITH b AS (
  SELECT file_id, count(*) AS n FROM vital_records GROUP BY file_id
),
t AS (
  SELECT file_id, count(*) AS n FROM csv_lines
  WHERE line_no > 1 AND length(line) > 0 GROUP BY file_id
),
a AS (
  SELECT s.file_id, s.file_format, s.declared_rows,
         CAST(CASE WHEN s.file_format = 'row_batch' THEN coalesce(b.n, 0)
                   WHEN s.file_format = 'delimited_text' THEN coalesce(t.n, 0)
                   ELSE 0 END AS BIGINT) AS actual_rows
  FROM submissions s
  LEFT JOIN b ON b.file_id = s.file_id
  LEFT JOIN t ON t.file_id = s.file_id
)
SELECT file_id, file_format, declared_rows, actual_rows,
       actual_rows - declared_rows AS difference, actual_rows = declared_rows AS matches
FROM a"""

LATE_ARRIVALS_SQL = """WITH d AS (
  SELECT r.file_id, epoch_us(r.received_at) - epoch_us(s.received_at) AS delay
  FROM vital_records r JOIN submissions s ON s.file_id = r.file_id
)
SELECT file_id, count(*) AS late_rows, max(delay) / 3600000000.0 AS max_delay_hours
FROM d WHERE delay > 86400000000 GROUP BY file_id"""

REVISION_DRIFT_SQL = f"""WITH {CLEAN_RECORDS_CTE},
r AS (
  SELECT c.area_code, c.year, c.race, c.sex, s.revision,
         avg(c.life_expectancy) AS life, avg(c.death_rate) AS rate
  FROM clean c JOIN submissions s ON s.file_id = c.file_id
  GROUP BY c.area_code, c.year, c.race, c.sex, s.revision
),
cells AS (
  SELECT area_code, year, race, sex,
         max(life) FILTER (WHERE revision = 1) AS first_life,
         max(rate) FILTER (WHERE revision = 1) AS first_rate,
         count(*) FILTER (WHERE revision = 1) AS firsts,
         max(revision) AS latest,
         arg_max_null(life, revision) AS latest_life,
         arg_max_null(rate, revision) AS latest_rate
  FROM r GROUP BY area_code, year, race, sex
)
SELECT area_code, year, count(*) AS cells,
       avg(abs(latest_life - first_life)) AS mean_abs_life_change,
       max(abs(latest_life - first_life)) AS max_abs_life_change,
       avg(abs(latest_rate - first_rate)) AS mean_abs_rate_change
FROM cells WHERE firsts > 0 AND latest > 1
GROUP BY area_code, year"""

AREA_COVERAGE_SQL = f"""WITH {CLEAN_RECORDS_CTE},
p AS (
  SELECT area_code, min(year) AS first_reported, max(year) AS last_reported,
         count(DISTINCT year) AS years_reported
  FROM clean WHERE year IS NOT NULL GROUP BY area_code
)
SELECT p.area_code, a.first_year, p.first_reported, p.last_reported, p.years_reported,
       p.first_reported = a.first_year AS starts_as_registered
FROM p LEFT JOIN areas a ON a.area_code = p.area_code"""
