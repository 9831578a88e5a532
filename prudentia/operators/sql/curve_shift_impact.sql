, curves AS (SELECT * FROM shocks UNION ALL SELECT 'Reset', 0, 0, 0, 0, 0),
tenors(i, tenor, base_yield) AS (VALUES (0, '0-1y', 0.01::DOUBLE), (1, '1-3y', 0.0125::DOUBLE), (2, '3-5y', 0.015::DOUBLE), (3, '5-10y', 0.0175::DOUBLE), (4, '10y+', 0.02::DOUBLE)),
cg AS (
  SELECT scenario_id,
    CASE WHEN maturity_date IS NULL THEN '10y+'
         WHEN maturity_date - date <= 7 THEN '0-1y'
         WHEN maturity_date - date <= 30 THEN '1-3y'
         WHEN maturity_date - date <= 90 THEN '3-5y'
         WHEN maturity_date - date <= 180 THEN '5-10y'
         ELSE '10y+' END AS tenor,
    sum(CASE WHEN direction = 'inflow' THEN amount ELSE -amount END) AS gap
  FROM cf GROUP BY ALL
),
ip AS (SELECT scenario_id, tenor_bucket AS tenor, sum(pv01) AS pv01 FROM ir GROUP BY ALL),
sids AS (SELECT DISTINCT scenario_id FROM ir UNION SELECT DISTINCT scenario_id FROM cf),
grid AS (
  SELECT s.scenario_id, c.shock_name AS curve_name, t.tenor, t.base_yield,
    CASE t.i WHEN 0 THEN c.b0 WHEN 1 THEN c.b1 WHEN 2 THEN c.b2 WHEN 3 THEN c.b3 ELSE c.b4 END AS bps
  FROM sids s, curves c, tenors t
)
SELECT g.scenario_id, g.curve_name, g.tenor, g.bps / 10000.0 AS shock,
  CAST(coalesce(ip.pv01, 0) AS DOUBLE) AS pv01, CAST(coalesce(cg.gap, 0) AS DOUBLE) AS gap,
  CAST(coalesce(ip.pv01, 0) * g.bps / 10000 AS DOUBLE) AS delta_eve,
  CAST(coalesce(cg.gap, 0) * g.bps / 10000 AS DOUBLE) AS delta_nii,
  g.base_yield, g.base_yield + g.bps / 10000.0 AS shifted_yield
FROM grid g
LEFT JOIN ip ON ip.scenario_id IS NOT DISTINCT FROM g.scenario_id AND ip.tenor = g.tenor
LEFT JOIN cg ON cg.scenario_id IS NOT DISTINCT FROM g.scenario_id AND cg.tenor = g.tenor
