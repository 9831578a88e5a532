, rolled AS (
  SELECT d.scenario_id, d.date, sum(p.outflows - p.inflows) AS net_outflow_30d
  FROM daily d JOIN daily p ON p.scenario_id IS NOT DISTINCT FROM d.scenario_id AND p.date BETWEEN d.date - 29 AND d.date
  GROUP BY d.scenario_id, d.date
),
peaks AS (
  SELECT r.scenario_id, r.date, r.net_outflow_30d, p.net_outflow_30d AS peak_outflow_30d, p.date AS peak_date
  FROM rolled r JOIN rolled p ON p.scenario_id IS NOT DISTINCT FROM r.scenario_id AND p.date <= r.date
  QUALIFY row_number() OVER (PARTITION BY r.scenario_id, r.date ORDER BY p.net_outflow_30d DESC, p.date) = 1
)
SELECT * FROM peaks
