"""Equivalent DuckDB SQL for the queries of ``vitalis.plans.trends``, over the delivered tables."""

from vitalis.plans.profiling_sql import CLEAN_RECORDS_CTE, FOLDED_RECORDS_CTE

POPULATION_WEIGHTED_TREND_SQL = f"""WITH {CLEAN_RECORDS_CTE},
per_area AS (
  SELECT area_code, year, avg(life_expectancy::DOUBLE) AS life, avg(death_rate::DOUBLE) AS rate
  FROM clean WHERE year IS NOT NULL GROUP BY ALL
),
weighed AS (SELECT p.*, region, population::DOUBLE AS w FROM per_area p JOIN areas USING (area_code) WHERE population > 0),
levels AS (SELECT 'region' AS level, * FROM weighed UNION ALL SELECT 'all', * REPLACE (NULL AS region) FROM weighed)
SELECT level, region, year, count(*) AS areas,
       sum(life * w) / sum(w) FILTER (life IS NOT NULL) AS mean_life,
       sum(rate * w) / sum(w) FILTER (rate IS NOT NULL) AS mean_rate
FROM levels GROUP BY level, region, year"""

MORTALITY_SHOCKS_SQL = f"""WITH {FOLDED_RECORDS_CTE},
yearly AS (
  SELECT race, sex, year, avg(life_expectancy::DOUBLE) AS mean_life
  FROM folded WHERE year IS NOT NULL AND NOT isnan(life_expectancy) GROUP BY ALL
),
judged AS (
  SELECT y.race, y.sex, y.year, y.mean_life, avg(o.mean_life) AS expected_life, avg(o.mean_life) - y.mean_life AS shortfall
  FROM yearly y JOIN yearly o ON y.race IS NOT DISTINCT FROM o.race AND y.sex IS NOT DISTINCT FROM o.sex
    AND o.year <> y.year AND abs(o.year - y.year) <= 5
  GROUP BY y.race, y.sex, y.year, y.mean_life
  HAVING min(o.year) < y.year AND max(o.year) > y.year
),
usual AS (SELECT race, sex, avg(shortfall) + 2 * stddev_samp(shortfall) AS most FROM judged GROUP BY ALL)
SELECT j.* FROM judged j JOIN usual u ON j.race IS NOT DISTINCT FROM u.race AND j.sex IS NOT DISTINCT FROM u.sex
WHERE shortfall > most"""
