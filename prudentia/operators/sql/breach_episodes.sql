, l AS (
  SELECT scenario_id, date, 'LCR' AS limit_name, lcr AS value, 1.0::DOUBLE AS minimum FROM daily_ratios
  UNION ALL SELECT scenario_id, date, 'NSFR', nsfr, 1.0 FROM daily_ratios
  UNION ALL SELECT scenario_id, date, 'CET1', CASE WHEN rwa <> 0 THEN CAST(cet1 AS DOUBLE) / CAST(rwa AS DOUBLE) WHEN cet1 > 0 THEN 'inf'::DOUBLE WHEN cet1 < 0 THEN '-inf'::DOUBLE END, 0.045 FROM cap_daily
  UNION ALL SELECT scenario_id, date, 'CET1 with buffer', CASE WHEN rwa <> 0 THEN CAST(cet1 AS DOUBLE) / CAST(rwa AS DOUBLE) WHEN cet1 > 0 THEN 'inf'::DOUBLE WHEN cet1 < 0 THEN '-inf'::DOUBLE END, 0.07 FROM cap_daily
  UNION ALL SELECT scenario_id, date, 'Tier1', CASE WHEN rwa <> 0 THEN CAST(tier1 AS DOUBLE) / CAST(rwa AS DOUBLE) WHEN tier1 > 0 THEN 'inf'::DOUBLE WHEN tier1 < 0 THEN '-inf'::DOUBLE END, 0.06 FROM cap_daily
),
judged AS (SELECT *, value < minimum AS breach FROM l WHERE value IS NOT NULL),
-- a date starts an episode if the date before it holds the limit or there is none
marked AS (SELECT *, breach AND NOT coalesce(lag(breach) OVER (PARTITION BY scenario_id, limit_name ORDER BY date), false) AS starts FROM judged),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY scenario_id, limit_name ORDER BY date) AS episode, max(CASE WHEN NOT breach THEN date END) OVER (PARTITION BY scenario_id, limit_name) AS last_held FROM marked)
SELECT scenario_id, limit_name, min(date) AS first_date, max(date) AS last_date, count(*) AS breach_days, min(value) AS worst_value,
  first(date ORDER BY value, date) AS worst_date, coalesce(max(last_held) < min(date), true) AS ongoing
FROM numbered WHERE breach GROUP BY scenario_id, limit_name, episode
