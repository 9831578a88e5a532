, g AS (SELECT CAST(i / 100 AS DECIMAL(3, 2)) AS rwa_shock FROM range(0, 101, 5) t(i)),
s AS (SELECT cap.*, g.rwa_shock, cap.rwa * (1 + g.rwa_shock) AS shocked FROM cap, g)
SELECT scenario_id, rwa_shock, CAST(shocked AS DOUBLE) AS shocked_rwa,
  CASE WHEN shocked > 0 THEN CAST(cet1 AS DOUBLE) / CAST(shocked AS DOUBLE) ELSE 'inf'::DOUBLE END AS cet1_ratio,
  CASE WHEN shocked > 0 THEN CAST(tier1 AS DOUBLE) / CAST(shocked AS DOUBLE) ELSE 'inf'::DOUBLE END AS tier1_ratio,
  CASE WHEN shocked > 0 THEN CAST(total_capital AS DOUBLE) / CAST(shocked AS DOUBLE) ELSE 'inf'::DOUBLE END AS total_capital_ratio
FROM s
