, l AS (
  SELECT scenario_id, date, 'LCR' AS limit_name, lcr AS value, 1.0::DOUBLE AS minimum FROM daily_ratios
  UNION ALL SELECT scenario_id, date, 'NSFR', nsfr, 1.0 FROM daily_ratios
  UNION ALL SELECT scenario_id, date, 'CET1', CASE WHEN rwa <> 0 THEN CAST(cet1 AS DOUBLE) / CAST(rwa AS DOUBLE) WHEN cet1 > 0 THEN 'inf'::DOUBLE WHEN cet1 < 0 THEN '-inf'::DOUBLE END, 0.045 FROM cap_daily
  UNION ALL SELECT scenario_id, date, 'CET1 with buffer', CASE WHEN rwa <> 0 THEN CAST(cet1 AS DOUBLE) / CAST(rwa AS DOUBLE) WHEN cet1 > 0 THEN 'inf'::DOUBLE WHEN cet1 < 0 THEN '-inf'::DOUBLE END, 0.07 FROM cap_daily
  UNION ALL SELECT scenario_id, date, 'Tier1', CASE WHEN rwa <> 0 THEN CAST(tier1 AS DOUBLE) / CAST(rwa AS DOUBLE) WHEN tier1 > 0 THEN 'inf'::DOUBLE WHEN tier1 < 0 THEN '-inf'::DOUBLE END, 0.06 FROM cap_daily
)
, m AS (SELECT *, value < minimum AS breach FROM l)
SELECT scenario_id, limit_name, max(minimum) AS minimum, count(*) AS days,
  count(*) FILTER (WHERE breach) AS breach_days,
  min(date) FILTER (WHERE breach) AS first_breach,
  max(date) FILTER (WHERE breach) AS last_breach,
  min(value) AS lowest_value
FROM m GROUP BY scenario_id, limit_name
