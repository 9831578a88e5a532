, month_starts AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 MONTH)) AS DATE) AS month FROM rw
),
firsts AS (SELECT scenario_id, CAST(date_trunc('month', min(date)) AS DATE) AS first_month FROM rw WHERE date IS NOT NULL GROUP BY scenario_id),
-- every exposure that stands at each month's end
standing AS (
  SELECT scenario_id, exposure_id, month, rwa_amount AS r, amount AS a, risk_weight AS w
  FROM rw JOIN month_starts ON date < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY scenario_id, exposure_id, month ORDER BY date DESC, id DESC) = 1
),
moves AS (
  SELECT n.scenario_id, n.month, coalesce(sum(n.r), 0) AS closing, coalesce(sum(o.r), 0) AS opening,
    coalesce(sum(CASE WHEN o.month IS NULL THEN n.r END), 0) AS new_exposures,
    coalesce(sum((n.a - o.a) * o.w), 0) AS size_change,
    coalesce(sum(n.a * (n.w - o.w)), 0) AS weight_change
  FROM standing n LEFT JOIN standing o
    ON o.scenario_id IS NOT DISTINCT FROM n.scenario_id AND o.exposure_id IS NOT DISTINCT FROM n.exposure_id AND o.month = n.month - INTERVAL 1 MONTH
  GROUP BY n.scenario_id, n.month
)
SELECT scenario_id, month, opening, new_exposures, size_change, weight_change,
  closing - opening - new_exposures - size_change - weight_change AS other_change, closing
FROM moves
