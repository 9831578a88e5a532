SELECT scenario_id, date, CAST(rwa AS DOUBLE) AS rwa, CAST(cet1 AS DOUBLE) AS cet1, CAST(tier1 AS DOUBLE) AS tier1,
  CAST(total_capital AS DOUBLE) AS total_capital, CAST(total_assets AS DOUBLE) AS total_assets,
  CAST(total_liabilities AS DOUBLE) AS total_liabilities,
  CASE WHEN rwa <> 0 THEN CAST(cet1 AS DOUBLE) / CAST(rwa AS DOUBLE) WHEN cet1 > 0 THEN 'inf'::DOUBLE WHEN cet1 < 0 THEN '-inf'::DOUBLE END AS cet1_ratio,
  CASE WHEN rwa <> 0 THEN CAST(tier1 AS DOUBLE) / CAST(rwa AS DOUBLE) WHEN tier1 > 0 THEN 'inf'::DOUBLE WHEN tier1 < 0 THEN '-inf'::DOUBLE END AS tier1_ratio,
  CASE WHEN rwa <> 0 THEN CAST(total_capital AS DOUBLE) / CAST(rwa AS DOUBLE) WHEN total_capital > 0 THEN 'inf'::DOUBLE WHEN total_capital < 0 THEN '-inf'::DOUBLE END AS total_capital_ratio
FROM cap_daily
