, f AS (
  SELECT scenario_id, coalesce(sum(CASE WHEN approach = 'STD' THEN rwa_amount END), 0) AS std,
    coalesce(sum(CASE WHEN approach = 'IRB' THEN rwa_amount END), 0) AS irb
  FROM rw GROUP BY scenario_id
)
SELECT cap.scenario_id, CAST(cap.rwa AS DOUBLE) AS rwa,
  CASE WHEN cap.rwa > 0 THEN CAST(cap.cet1 AS DOUBLE) / CAST(cap.rwa AS DOUBLE) ELSE 'inf'::DOUBLE END AS cet1_ratio,
  CASE WHEN cap.rwa > 0 THEN CAST(cap.tier1 AS DOUBLE) / CAST(cap.rwa AS DOUBLE) ELSE 'inf'::DOUBLE END AS tier1_ratio,
  CASE WHEN cap.rwa > 0 THEN CAST(cap.total_capital AS DOUBLE) / CAST(cap.rwa AS DOUBLE) ELSE 'inf'::DOUBLE END AS total_capital_ratio,
  CAST(coalesce(f.std, 0) AS DOUBLE) AS std_rwa, CAST(coalesce(f.irb, 0) AS DOUBLE) AS irb_rwa,
  CAST(0.725 * coalesce(f.std, 0) AS DOUBLE) AS floor, coalesce(f.irb < 0.725 * f.std, false) AS binding
FROM cap LEFT JOIN f ON f.scenario_id IS NOT DISTINCT FROM cap.scenario_id
