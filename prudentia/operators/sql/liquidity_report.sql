SELECT liq.scenario_id, CAST(hqla AS DOUBLE) AS hqla,
  CAST(outflows - least(CAST(inflows AS DECIMAL(38, 8)), CAST((SELECT cap FROM prm) * CAST(outflows AS DECIMAL(28, 2)) AS DECIMAL(38, 8))) AS DOUBLE) AS net_outflows,
  CASE WHEN outflows - least(CAST(inflows AS DECIMAL(38, 8)), CAST((SELECT cap FROM prm) * CAST(outflows AS DECIMAL(28, 2)) AS DECIMAL(38, 8))) > 0
       THEN CAST(hqla AS DOUBLE) / CAST(outflows - least(CAST(inflows AS DECIMAL(38, 8)), CAST((SELECT cap FROM prm) * CAST(outflows AS DECIMAL(28, 2)) AS DECIMAL(38, 8))) AS DOUBLE)
       ELSE 'inf'::DOUBLE END AS lcr,
  CAST(asf AS DOUBLE) AS asf, CAST(rsf AS DOUBLE) AS rsf,
  CASE WHEN rsf > 0 THEN CAST(asf AS DOUBLE) / CAST(rsf AS DOUBLE) ELSE 'inf'::DOUBLE END AS nsfr,
  latest.latest_date, latest.latest_lcr
FROM liq LEFT JOIN latest ON latest.scenario_id IS NOT DISTINCT FROM liq.scenario_id
