"""Equivalent DuckDB SQL for the queries of ``vitalis.plans.audit``, over the delivered tables."""

from vitalis.plans.profiling_sql import TYPED_RECORDS_CTE

CELLS_AS_OF_SQL = f"""WITH {TYPED_RECORDS_CTE},
writes AS (
  SELECT area_code, year, race, sex, life_expectancy::DOUBLE AS life, death_rate::DOUBLE AS rate, received_at AS ts, 0 AS kind, record_id AS id
  FROM typed WHERE life_expectancy IS NOT NULL
  UNION ALL
  SELECT area_code, year, race, sex, life_expectancy, death_rate, corrected_at, 1, correction_id FROM corrections
)
SELECT correction_id,
       first(life ORDER BY ts DESC, kind DESC, id DESC) FILTER (WHERE life IS NOT NULL) AS life_before,
       first(rate ORDER BY ts DESC, kind DESC, id DESC) FILTER (WHERE rate IS NOT NULL) AS rate_before,
       max(ts) AS known_since
FROM (SELECT DISTINCT correction_id, area_code, year, race, sex, corrected_at FROM corrections) c
LEFT JOIN writes w ON w.area_code = c.area_code AND w.year = c.year AND w.race = c.race AND w.sex = c.sex AND ts < corrected_at
GROUP BY correction_id"""

# Compares every code with the whole registry.
AREA_CODE_REPAIR_SQL = """WITH places AS (SELECT area_code AS code, unnest(range(1, length(area_code) + 1)) AS place FROM areas),
made_up AS (
  SELECT substr(code, 1, place - 1) || substr(code, place + 1) AS code FROM places
  UNION
  SELECT substr(code, 1, place - 1) || 'X' || substr(code, place + 1) FROM places
),
unknown AS (SELECT code FROM made_up UNION SELECT area_code FROM vital_records),
near AS (
  SELECT code, count(a.area_code) AS candidates, min(a.area_code) AS only_one
  FROM unknown LEFT JOIN areas a ON levenshtein(code, a.area_code) = 1
  WHERE code NOT IN (SELECT area_code FROM areas) GROUP BY code
)
SELECT code AS typed_code, CASE WHEN candidates = 1 THEN only_one END AS area_code, candidates,
       (SELECT count(*) FROM vital_records v WHERE v.area_code = code) AS records
FROM near"""
