, s AS (
  SELECT scenario_id, coalesce(sum(CASE WHEN approach = 'STD' THEN rwa_amount END), 0) AS std,
    coalesce(sum(CASE WHEN approach = 'IRB' THEN rwa_amount END), 0) AS irb
  FROM rw GROUP BY scenario_id
)
SELECT scenario_id, CAST(std AS DOUBLE) AS std_rwa, CAST(irb AS DOUBLE) AS irb_rwa, CAST(0.725 * std AS DOUBLE) AS floor,
  irb < 0.725 * std AS binding
FROM s
