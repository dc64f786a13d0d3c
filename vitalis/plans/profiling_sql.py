"""Equivalent DuckDB SQL for the profiling queries, over the delivered tables.

Each constant states in plain SQL what the query of the same name in
``vitalis.plans.profiling`` returns; the tests run both and compare. The
SQL reads the tables as views named after them (``vital_records``).
"""

# White space trimmed from fields: space, tab, line feed, carriage return, form feed, vertical tab.
_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
# A decimal literal or NaN, and a whole number (the same patterns the Spark jobs use).
_DECIMAL = r"(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)"
_WHOLE = r"[+-]?[0-9]+"


def _number(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}, {_WS}), '{_DECIMAL}') "
        f"THEN TRY_CAST(trim({c}, {_WS}) AS FLOAT) END"
    )


def _whole(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}, {_WS}), '{_WHOLE}') "
        f"THEN TRY_CAST(trim({c}, {_WS}) AS INTEGER) END"
    )


TYPED_RECORDS_CTE = f"""typed AS (
  SELECT record_id, file_id, area_code, {_whole('year')} AS year, race, sex,
         {_number('life_expectancy')} AS life_expectancy,
         {_number('death_rate')} AS death_rate, received_at
  FROM vital_records
)"""

CLEAN_RECORDS_CTE = f"""{TYPED_RECORDS_CTE},
clean AS (SELECT * FROM typed WHERE life_expectancy IS NOT NULL)"""

CLEAN_RECORDS_SQL = f"""WITH {CLEAN_RECORDS_CTE}
SELECT record_id, file_id, area_code, year, race, sex, life_expectancy, death_rate, received_at
FROM clean"""

ROW_COUNTS_SQL = f"""WITH {TYPED_RECORDS_CTE}
SELECT count(*) AS total_rows,
       count(life_expectancy) AS clean_rows,
       count(*) - count(life_expectancy) AS dropped_rows
FROM typed"""

DESCRIBE_MEASURES_SQL = f"""WITH {CLEAN_RECORDS_CTE}
SELECT 'life_expectancy' AS measure, count(life_expectancy) AS count,
       avg(life_expectancy) AS mean, stddev_samp(life_expectancy) AS stddev,
       min(life_expectancy) AS min, max(life_expectancy) AS max
FROM clean
UNION ALL
SELECT 'death_rate', count(death_rate), avg(death_rate), stddev_samp(death_rate),
       min(death_rate), max(death_rate)
FROM clean"""

SIGMA_BOUNDS_SQL = f"""WITH {CLEAN_RECORDS_CTE},
m AS (SELECT avg(life_expectancy) AS mean_life, stddev_samp(life_expectancy) AS sd_life,
             avg(death_rate) AS mean_rate, stddev_samp(death_rate) AS sd_rate FROM clean)
SELECT mean_life, sd_life, mean_life - 2 * sd_life AS low_life,
       mean_rate, sd_rate, mean_rate - 2 * sd_rate AS low_rate
FROM m"""

YEARLY_MEANS_SQL = f"""WITH {CLEAN_RECORDS_CTE}
SELECT year, CAST(avg(death_rate) AS FLOAT) AS mean_rate,
       CAST(avg(life_expectancy) AS FLOAT) AS mean_life
FROM clean GROUP BY year ORDER BY year NULLS FIRST"""

YEARLY_MEAN_RANGE_SQL = f"""WITH {CLEAN_RECORDS_CTE},
y AS (SELECT year, CAST(avg(death_rate) AS FLOAT) AS mean_rate,
             CAST(avg(life_expectancy) AS FLOAT) AS mean_life
      FROM clean GROUP BY year)
SELECT min(mean_rate) AS min_mean_rate, max(mean_rate) AS max_mean_rate,
       min(mean_life) AS min_mean_life, max(mean_life) AS max_mean_life
FROM y"""

FIRST_YEARS_PREVIEW_SQL = f"""WITH {CLEAN_RECORDS_CTE}
SELECT year, CAST(avg(death_rate) AS FLOAT) AS mean_rate,
       CAST(avg(life_expectancy) AS FLOAT) AS mean_life
FROM clean GROUP BY year ORDER BY year NULLS FIRST LIMIT 30"""

YEARLY_LINE_SERIES_SQL = f"""WITH {CLEAN_RECORDS_CTE},
y AS (SELECT year, CAST(avg(death_rate) AS FLOAT) AS mean_rate,
             CAST(avg(life_expectancy) AS FLOAT) AS mean_life
      FROM clean GROUP BY year)
SELECT 'death_rate' AS series, year AS x, mean_rate AS y FROM y
UNION ALL
SELECT 'life_expectancy', year, mean_life FROM y"""

YEARLY_STATS_BY_GROUP_SQL = f"""WITH {CLEAN_RECORDS_CTE}
SELECT year, race, sex, count(*) AS rows,
       avg(life_expectancy) AS mean_life, stddev_samp(life_expectancy) AS sd_life,
       avg(death_rate) AS mean_rate, stddev_samp(death_rate) AS sd_rate
FROM clean GROUP BY year, race, sex"""


def _grouped(keys: str, value: str, alias: str, out_type: str) -> str:
    cast = "TRY_CAST" if out_type.startswith("DECIMAL") else "CAST"
    order = ", ".join(f"{k} NULLS FIRST" for k in keys.split(", "))
    return f"""WITH {CLEAN_RECORDS_CTE}
SELECT {keys}, {cast}({value} AS {out_type}) AS {alias}
FROM clean GROUP BY {keys} ORDER BY {order}"""


MEAN_LIFE_BY_RACE_SQL = _grouped("race", "avg(life_expectancy)", "mean_life", "DECIMAL(3,1)")
MEAN_LIFE_BY_SEX_SQL = _grouped("sex", "avg(life_expectancy)", "mean_life", "DECIMAL(3,1)")
MEAN_LIFE_BY_RACE_SEX_SQL = _grouped("race, sex", "avg(life_expectancy)", "mean_life", "FLOAT")
MEAN_RATE_BY_RACE_SQL = _grouped("race", "avg(death_rate)", "mean_rate", "DECIMAL(5,1)")
MEAN_RATE_BY_SEX_SQL = _grouped("sex", "avg(death_rate)", "mean_rate", "DECIMAL(5,1)")
MEAN_RATE_BY_RACE_SEX_SQL = _grouped("race, sex", "avg(death_rate)", "mean_rate", "FLOAT")
STD_LIFE_BY_RACE_SQL = _grouped(
    "race", "stddev_samp(life_expectancy)", "std_life", "DECIMAL(3,1)"
)
STD_LIFE_BY_SEX_SQL = _grouped("sex", "stddev_samp(life_expectancy)", "std_life", "DECIMAL(3,1)")
STD_LIFE_BY_RACE_SEX_SQL = _grouped(
    "race, sex", "stddev_samp(life_expectancy)", "std_life", "DECIMAL(3,1)"
)
STD_RATE_BY_RACE_SQL = _grouped("race", "stddev_samp(death_rate)", "std_rate", "DECIMAL(4,1)")
STD_RATE_BY_SEX_SQL = _grouped("sex", "stddev_samp(death_rate)", "std_rate", "DECIMAL(4,1)")
STD_RATE_BY_RACE_SEX_SQL = _grouped(
    "race, sex", "stddev_samp(death_rate)", "std_rate", "DECIMAL(4,1)"
)

GROUPED_STATISTICS_SQL = f"""WITH {CLEAN_RECORDS_CTE}
SELECT 'race' AS grouping, race, CAST(NULL AS VARCHAR) AS sex, 'life_expectancy' AS measure,
       count(life_expectancy) AS n, avg(life_expectancy) AS mean,
       stddev_samp(life_expectancy) AS stddev
FROM clean GROUP BY race
UNION ALL
SELECT 'race', race, NULL, 'death_rate', count(death_rate), avg(death_rate),
       stddev_samp(death_rate)
FROM clean GROUP BY race
UNION ALL
SELECT 'sex', NULL, sex, 'life_expectancy', count(life_expectancy), avg(life_expectancy),
       stddev_samp(life_expectancy)
FROM clean GROUP BY sex
UNION ALL
SELECT 'sex', NULL, sex, 'death_rate', count(death_rate), avg(death_rate),
       stddev_samp(death_rate)
FROM clean GROUP BY sex
UNION ALL
SELECT 'race_sex', race, sex, 'life_expectancy', count(life_expectancy), avg(life_expectancy),
       stddev_samp(life_expectancy)
FROM clean GROUP BY race, sex
UNION ALL
SELECT 'race_sex', race, sex, 'death_rate', count(death_rate), avg(death_rate),
       stddev_samp(death_rate)
FROM clean GROUP BY race, sex"""


def _bar(measure: str) -> str:
    return f"""WITH {CLEAN_RECORDS_CTE}
SELECT race,
       CAST(avg(CASE WHEN sex = 'Both Sexes' THEN {measure} END) AS FLOAT) AS both_sexes,
       CAST(avg(CASE WHEN sex = 'Female' THEN {measure} END) AS FLOAT) AS female,
       CAST(avg(CASE WHEN sex = 'Male' THEN {measure} END) AS FLOAT) AS male
FROM clean GROUP BY race"""


LIFE_BAR_MATRIX_SQL = _bar("life_expectancy")
RATE_BAR_MATRIX_SQL = _bar("death_rate")

# Clean rows flagged against the global cut-offs two sample deviations below the means.
LOW_OUTLIER_CTE = f"""{CLEAN_RECORDS_CTE},
cut AS (SELECT avg(life_expectancy) - 2 * stddev_samp(life_expectancy) AS low_life,
               avg(death_rate) - 2 * stddev_samp(death_rate) AS low_rate FROM clean),
flagged AS (
  SELECT clean.*, coalesce(life_expectancy < low_life, false) AS life_hit,
         coalesce(death_rate < low_rate, false) AS rate_hit
  FROM clean, cut
),
outliers AS (SELECT * FROM flagged WHERE life_hit OR rate_hit)"""

LOW_OUTLIERS_SQL = f"""WITH {LOW_OUTLIER_CTE}
SELECT record_id, area_code, year, race, sex, life_expectancy, death_rate
FROM outliers ORDER BY year NULLS FIRST"""

HIGH_RATE_OUTLIERS_SQL = f"""WITH {CLEAN_RECORDS_CTE},
cut AS (SELECT avg(life_expectancy) - 2 * stddev_samp(life_expectancy) AS low_life,
               avg(death_rate) + 2 * stddev_samp(death_rate) AS high_rate FROM clean)
SELECT record_id, area_code, year, race, sex, life_expectancy, death_rate
FROM clean, cut
WHERE coalesce(life_expectancy < low_life, false) OR coalesce(death_rate > high_rate, false)
ORDER BY year NULLS FIRST"""

OUTLIER_DESCRIBE_SQL = f"""WITH {LOW_OUTLIER_CTE}
SELECT 'life_expectancy' AS measure, count(life_expectancy) AS count,
       avg(life_expectancy) AS mean, stddev_samp(life_expectancy) AS stddev,
       min(life_expectancy) AS min, max(life_expectancy) AS max
FROM outliers
UNION ALL
SELECT 'death_rate', count(death_rate), avg(death_rate), stddev_samp(death_rate),
       min(death_rate), max(death_rate)
FROM outliers"""


def _share(keys: str, counted: str) -> str:
    return f"""WITH {LOW_OUTLIER_CTE},
c AS (SELECT {keys}, {counted} AS count FROM outliers GROUP BY {keys})
SELECT {keys}, count,
       CAST(CAST(count AS DOUBLE) / NULLIF(CAST(sum(count) OVER () AS DOUBLE), 0) * 100 AS FLOAT)
         AS percent
FROM c ORDER BY count DESC"""


OUTLIER_SHARE_BY_RACE_SQL = _share("race", "count(race)")
OUTLIER_SHARE_BY_SEX_SQL = _share("sex", "count(sex)")
OUTLIER_SHARE_BY_RACE_SEX_SQL = _share("race, sex", "count(*)")

OUTLIERS_BY_YEAR_SQL = f"""WITH {LOW_OUTLIER_CTE}
SELECT year, count(*) AS outliers, count(*) FILTER (WHERE life_hit) AS low_life_rows,
       count(*) FILTER (WHERE rate_hit) AS low_rate_rows
FROM outliers GROUP BY year"""

GROUP_SIGMA_OUTLIERS_SQL = f"""WITH {CLEAN_RECORDS_CTE},
g AS (SELECT race, sex, avg(life_expectancy) AS group_mean,
             avg(life_expectancy) - 2 * stddev_samp(life_expectancy) AS group_cutoff
      FROM clean GROUP BY race, sex)
SELECT c.record_id, c.race, c.sex, c.life_expectancy, g.group_mean, g.group_cutoff
FROM clean c JOIN g ON c.race IS NOT DISTINCT FROM g.race AND c.sex IS NOT DISTINCT FROM g.sex
WHERE c.life_expectancy < g.group_cutoff"""

CLEANED_CATEGORY_MEANS_SQL = f"""WITH {CLEAN_RECORDS_CTE},
f AS (SELECT *, lower(nfc_normalize(trim(race))) AS rk, lower(nfc_normalize(trim(sex))) AS sk FROM clean),
rs AS (SELECT rk, sk, race, count(*) AS n FROM f GROUP BY rk, sk, race),
ss AS (SELECT rk, sk, sex, count(*) AS n FROM f GROUP BY rk, sk, sex),
rl AS (SELECT rk, sk, first(race ORDER BY n DESC, race) AS race FROM rs GROUP BY rk, sk),
sl AS (SELECT rk, sk, first(sex ORDER BY n DESC, sex) AS sex FROM ss GROUP BY rk, sk),
g AS (
  SELECT rk, sk, count(DISTINCT (race, sex)) AS spellings, count(*) AS rows,
         avg(life_expectancy) AS mean_life, avg(death_rate) AS mean_rate
  FROM f GROUP BY rk, sk
)
SELECT rl.race, sl.sex, g.spellings, g.rows, g.mean_life, g.mean_rate
FROM g
JOIN rl ON rl.rk IS NOT DISTINCT FROM g.rk AND rl.sk IS NOT DISTINCT FROM g.sk
JOIN sl ON sl.rk IS NOT DISTINCT FROM g.rk AND sl.sk IS NOT DISTINCT FROM g.sk"""

FOLDED_RECORDS_CTE = f"""{CLEAN_RECORDS_CTE},
trimmed AS (
  SELECT * REPLACE (lower(trim(nfc_normalize(race), {_WS})) AS race, lower(trim(nfc_normalize(sex), {_WS})) AS sex) FROM clean
),
folded AS (SELECT * REPLACE (CASE sex WHEN 'f' THEN 'female' WHEN 'm' THEN 'male' ELSE sex END AS sex) FROM trimmed)"""

SEX_CODE_MAPPING_SQL = f"""WITH {FOLDED_RECORDS_CTE}
SELECT race, sex, count(*) AS rows, avg(life_expectancy::DOUBLE) AS mean_life, avg(death_rate::DOUBLE) AS mean_rate
FROM folded GROUP BY race, sex"""
