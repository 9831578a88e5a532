SELECT scenario_id, CAST(cet1 AS DOUBLE) AS cet1, CAST(tier1 AS DOUBLE) AS tier1, CAST(total_capital AS DOUBLE) AS total_capital,
  CAST(rwa AS DOUBLE) AS rwa,
  CASE WHEN rwa > 0 THEN CAST(cet1 AS DOUBLE) / CAST(rwa AS DOUBLE) ELSE 'inf'::DOUBLE END AS cet1_ratio,
  CASE WHEN rwa > 0 THEN CAST(tier1 AS DOUBLE) / CAST(rwa AS DOUBLE) ELSE 'inf'::DOUBLE END AS tier1_ratio,
  CASE WHEN rwa > 0 THEN CAST(total_capital AS DOUBLE) / CAST(rwa AS DOUBLE) ELSE 'inf'::DOUBLE END AS total_capital_ratio
FROM cap
