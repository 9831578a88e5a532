, days AS (SELECT DISTINCT scenario_id, date FROM (SELECT scenario_id, date FROM rw UNION ALL SELECT scenario_id, date FROM bs) u),
-- on each date, every exposure's latest row up to then
standing AS (
  SELECT scenario_id, day, sum(rwa_amount) AS rwa FROM (
    SELECT d.scenario_id, d.date AS day, r.rwa_amount,
      row_number() OVER (PARTITION BY d.scenario_id, d.date, r.exposure_id ORDER BY r.date DESC, r.id DESC) AS age
    FROM days d JOIN rw r ON r.scenario_id IS NOT DISTINCT FROM d.scenario_id AND r.date <= d.date
  ) x WHERE age = 1 GROUP BY scenario_id, day
),
items AS (
  SELECT scenario_id, day,
    sum(CASE WHEN item = 'CET1' THEN amount END) AS cet1, sum(CASE WHEN item = 'Tier1' THEN amount END) AS tier1,
    sum(CASE WHEN item = 'Total Capital' THEN amount END) AS total_capital
  FROM (
    SELECT d.scenario_id, d.date AS day, b.item, b.amount, b.date, max(b.date) OVER (PARTITION BY d.scenario_id, d.date, b.item) AS latest
    FROM days d JOIN bs b ON b.scenario_id IS NOT DISTINCT FROM d.scenario_id AND b.date <= d.date
  ) x WHERE date = latest GROUP BY scenario_id, day
),
joined AS (
  SELECT d.scenario_id, d.date, coalesce(s.rwa, 0) AS rwa, cet1, tier1, total_capital
  FROM days d
  LEFT JOIN standing s ON s.scenario_id IS NOT DISTINCT FROM d.scenario_id AND s.day = d.date
  LEFT JOIN items i ON i.scenario_id IS NOT DISTINCT FROM d.scenario_id AND i.day = d.date
)
SELECT scenario_id, date, CAST(rwa AS DOUBLE) AS rwa, CAST(cet1 AS DOUBLE) AS cet1, CAST(tier1 AS DOUBLE) AS tier1, CAST(total_capital AS DOUBLE) AS total_capital,
  CASE WHEN cet1 IS NULL THEN NULL WHEN rwa > 0 THEN CAST(cet1 AS DOUBLE) / CAST(rwa AS DOUBLE) ELSE 'inf'::DOUBLE END AS cet1_ratio,
  CASE WHEN tier1 IS NULL THEN NULL WHEN rwa > 0 THEN CAST(tier1 AS DOUBLE) / CAST(rwa AS DOUBLE) ELSE 'inf'::DOUBLE END AS tier1_ratio,
  CASE WHEN total_capital IS NULL THEN NULL WHEN rwa > 0 THEN CAST(total_capital AS DOUBLE) / CAST(rwa AS DOUBLE) ELSE 'inf'::DOUBLE END AS total_capital_ratio
FROM joined
