, d AS (
  SELECT scenario_id, date, inflows AS i, least(CAST(inflows AS DECIMAL(38, 8)), CAST((SELECT cap FROM prm) * CAST(outflows AS DECIMAL(28, 2)) AS DECIMAL(38, 8))) AS m FROM daily
)
SELECT cf.id, cf.scenario_id, cf.date, cf.direction,
  CASE WHEN cf.direction = 'inflow' THEN
         CASE WHEN d.i > 0 THEN CAST(cf.amount AS DOUBLE) * CAST(d.m AS DOUBLE) / CAST(d.i AS DOUBLE) ELSE 0.0 END
       ELSE -CAST(cf.amount AS DOUBLE) END AS capped_amount
FROM cf JOIN d ON cf.scenario_id IS NOT DISTINCT FROM d.scenario_id AND cf.date = d.date
WHERE cf.direction IN ('inflow', 'outflow')
