SELECT scenario_id,
  CAST(hqla AS DOUBLE) AS hqla, CAST(outflows AS DOUBLE) AS outflows, CAST(inflows AS DOUBLE) AS inflows,
  CAST(outflows - least(CAST(inflows AS DECIMAL(38, 8)), CAST((SELECT cap FROM prm) * CAST(outflows AS DECIMAL(28, 2)) AS DECIMAL(38, 8))) AS DOUBLE) AS net_outflows,
  CASE WHEN outflows - least(CAST(inflows AS DECIMAL(38, 8)), CAST((SELECT cap FROM prm) * CAST(outflows AS DECIMAL(28, 2)) AS DECIMAL(38, 8))) > 0
       THEN CAST(hqla AS DOUBLE) / CAST(outflows - least(CAST(inflows AS DECIMAL(38, 8)), CAST((SELECT cap FROM prm) * CAST(outflows AS DECIMAL(28, 2)) AS DECIMAL(38, 8))) AS DOUBLE)
       ELSE 'inf'::DOUBLE END AS lcr
FROM liq
