SELECT scenario_id, 1 AS step, 'HQLA' AS label, 'absolute' AS measure, CAST(hqla AS DOUBLE) AS value FROM liq
UNION ALL SELECT scenario_id, 2, 'Outflows', 'relative', CAST(-outflows AS DOUBLE) FROM liq
UNION ALL SELECT scenario_id, 3, 'Inflows (capped)', 'relative', CAST(least(CAST(inflows AS DECIMAL(38, 8)), CAST((SELECT cap FROM prm) * CAST(outflows AS DECIMAL(28, 2)) AS DECIMAL(38, 8))) AS DOUBLE) FROM liq
UNION ALL SELECT scenario_id, 4, 'Net Outflows', 'total', CAST(outflows - least(CAST(inflows AS DECIMAL(38, 8)), CAST((SELECT cap FROM prm) * CAST(outflows AS DECIMAL(28, 2)) AS DECIMAL(38, 8))) AS DOUBLE) FROM liq
