"""Equivalent DuckDB SQL for the outliers by medians, over the delivered tables."""

from vitalis.plans.profiling_sql import FOLDED_RECORDS_CTE

ROBUST_OUTLIERS_SQL = f"""WITH {FOLDED_RECORDS_CTE},
grouped AS (
  SELECT f.record_id, f.year, f.sex, c.race, f.life_expectancy, f.death_rate,
         CASE WHEN NOT isnan(f.life_expectancy) THEN f.life_expectancy::DOUBLE END AS life,
         CASE WHEN NOT isnan(f.death_rate) THEN f.death_rate::DOUBLE END AS rate
  FROM folded f JOIN (SELECT DISTINCT record_id, race FROM vital_records) c USING (record_id)
),
middles AS (SELECT year, sex, median(life) AS life_median, median(rate) AS rate_median FROM grouped GROUP BY ALL),
cutoffs AS (
  SELECT g.year, g.sex,
         any_value(life_median) - 2 * 1.4826 * median(abs(life - life_median)) AS life_cutoff,
         any_value(rate_median) - 2 * 1.4826 * median(abs(rate - rate_median)) AS rate_cutoff
  FROM grouped g JOIN middles m ON g.year IS NOT DISTINCT FROM m.year AND g.sex IS NOT DISTINCT FROM m.sex GROUP BY ALL
)
SELECT record_id, g.year, race, g.sex, life_expectancy, death_rate, life_cutoff, rate_cutoff
FROM grouped g JOIN cutoffs c ON g.year IS NOT DISTINCT FROM c.year AND g.sex IS NOT DISTINCT FROM c.sex
WHERE life < life_cutoff OR rate < rate_cutoff"""
