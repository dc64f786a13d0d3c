"""Equivalent DuckDB SQL for the queries of ``vitalis.plans.consolidation``, over the delivered tables."""

from vitalis.plans.inbox_sql import INBOX_TRIAGE_SQL
from vitalis.plans.ingest_sql import PARSED_LINES_CTE
from vitalis.plans.profiling_sql import _WS, _number, _whole


def _category(c: str) -> str:
    return f"lower(trim(nfc_normalize({c}), {_WS}))"


_INPUT_CTE = f"""{PARSED_LINES_CTE},
delivered AS (
  SELECT file_id, area_code, true AS is_record, record_id AS number, year, race, sex, life_expectancy, death_rate FROM vital_records
  UNION ALL
  SELECT i.file_id, s.area_code, false, line_no, year, race, sex, life_expectancy, death_rate
  FROM ingested i LEFT JOIN submissions s USING (file_id)
),
typed_rows AS (
  SELECT d.area_code, {_whole('year')} AS year, {_category('race')} AS race,
         CASE {_category('sex')} WHEN 'f' THEN 'female' WHEN 'm' THEN 'male' ELSE {_category('sex')} END AS sex,
         {_number('life_expectancy')} AS life_expectancy, {_number('death_rate')} AS death_rate,
         received_at, file_id, is_record, number
  FROM delivered d LEFT JOIN (SELECT file_id, received_at FROM submissions) USING (file_id)
),
usable AS (
  SELECT * FROM typed_rows
  WHERE life_expectancy IS NOT NULL AND area_code IS NOT NULL AND year IS NOT NULL AND race IS NOT NULL AND sex IS NOT NULL
)"""

_LATEST = """SELECT * FROM {rows} QUALIFY row_number() OVER (
    PARTITION BY area_code, year, race, sex ORDER BY received_at DESC NULLS LAST, file_id DESC, is_record DESC, number DESC) = 1"""

CONSOLIDATED_CELLS_SQL = f"""WITH {_INPUT_CTE}
SELECT area_code, year, race, sex, life_expectancy, death_rate, file_id FROM ({_LATEST.format(rows='usable')})"""

_INBOX_LINES_CTE = PARSED_LINES_CTE.replace("csv_lines", "inbox_lines")
for _name in ("line_fields", "headers", "ingested"):
    _INBOX_LINES_CTE = _INBOX_LINES_CTE.replace(_name, f"inbox_{_name}")

INBOX_INGEST_SQL = f"""WITH {_INPUT_CTE},
{_INBOX_LINES_CTE},
verdicts AS ({INBOX_TRIAGE_SQL}),
arrived AS (
  SELECT f.area_code, {_whole('year')} AS year, {_category('race')} AS race,
         CASE {_category('sex')} WHEN 'f' THEN 'female' WHEN 'm' THEN 'male' ELSE {_category('sex')} END AS sex,
         {_number('life_expectancy')} AS life_expectancy, {_number('death_rate')} AS death_rate,
         f.received_at, i.file_id, false AS is_record, line_no AS number
  FROM inbox_ingested i JOIN inbox_files f USING (file_id) JOIN verdicts v USING (file_id)
  WHERE v.status IN ('new', 'revision')
),
everything AS (
  SELECT *, false AS is_new FROM usable
  UNION ALL
  SELECT *, true FROM arrived WHERE life_expectancy IS NOT NULL AND year IS NOT NULL AND race IS NOT NULL AND sex IS NOT NULL
),
before AS ({_LATEST.format(rows='usable')}),
after AS ({_LATEST.format(rows='everything')})
SELECT a.area_code, a.year, a.race, a.sex, CASE WHEN b.area_code IS NULL THEN 'added' ELSE 'changed' END AS change,
       b.life_expectancy AS old_life, a.life_expectancy AS new_life, b.death_rate AS old_rate, a.death_rate AS new_rate, a.file_id
FROM after a LEFT JOIN before b ON a.area_code = b.area_code AND a.year = b.year AND a.race = b.race AND a.sex = b.sex
WHERE a.is_new AND (b.area_code IS NULL OR a.life_expectancy IS DISTINCT FROM b.life_expectancy OR a.death_rate IS DISTINCT FROM b.death_rate)"""

# Exact counts, which the estimates come close to.
DELIVERY_OVERLAP_SQL = f"""WITH {_INPUT_CTE},
file_cells AS (SELECT DISTINCT file_id, area_code, year, race, sex FROM usable),
sizes AS (SELECT file_id, s.area_code AS sender, count(*) AS cells FROM file_cells f JOIN submissions s USING (file_id) GROUP BY ALL),
shared AS (
  SELECT a.file_id AS file_a, b.file_id AS file_b, count(*) AS cells
  FROM file_cells a JOIN file_cells b USING (area_code, year, race, sex) WHERE a.file_id < b.file_id GROUP BY ALL
)
SELECT a.file_id AS file_a, b.file_id AS file_b, coalesce(s.cells, 0) AS shared_cells, a.cells + b.cells - coalesce(s.cells, 0) AS all_cells
FROM sizes a JOIN sizes b ON a.sender = b.sender AND a.file_id < b.file_id
LEFT JOIN shared s ON s.file_a = a.file_id AND s.file_b = b.file_id"""
