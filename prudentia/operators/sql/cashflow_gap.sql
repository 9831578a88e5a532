, b AS (
  SELECT scenario_id, date,
    CASE WHEN maturity_date IS NULL THEN '>1y'
         WHEN maturity_date - date BETWEEN 0 AND 7 THEN '0-7d'
         WHEN maturity_date - date BETWEEN 8 AND 30 THEN '8-30d'
         WHEN maturity_date - date BETWEEN 31 AND 90 THEN '31-90d'
         WHEN maturity_date - date BETWEEN 91 AND 180 THEN '91-180d'
         WHEN maturity_date - date BETWEEN 181 AND 365 THEN '181-365d'
         ELSE '>1y' END AS bucket,
    coalesce(sum(CASE WHEN direction = 'inflow' THEN amount END), 0) AS b_in,
    coalesce(sum(CASE WHEN direction = 'outflow' THEN amount END), 0) AS b_out
  FROM cf WHERE direction IN ('inflow', 'outflow') GROUP BY ALL
), d AS (
  SELECT scenario_id, date, inflows AS i, least(CAST(inflows AS DECIMAL(38, 8)), CAST((SELECT cap FROM prm) * CAST(outflows AS DECIMAL(28, 2)) AS DECIMAL(38, 8))) AS m FROM daily
)
SELECT b.scenario_id, b.date, b.bucket,
  CASE WHEN d.i > 0 THEN CAST(b.b_in AS DOUBLE) * CAST(d.m AS DOUBLE) / CAST(d.i AS DOUBLE) ELSE 0.0 END - CAST(b.b_out AS DOUBLE) AS gap
FROM b JOIN d ON b.scenario_id IS NOT DISTINCT FROM d.scenario_id AND b.date = d.date
