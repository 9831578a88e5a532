, pooled_flows AS (
  SELECT date, sum(inflows) AS i, sum(outflows) AS o, sum(asf) AS asf, sum(rsf) AS rsf FROM daily GROUP BY date
),
pooled_net AS (
  SELECT *, o - least(CAST(i AS DECIMAL(38, 8)), CAST(0.75 * CAST(o AS DECIMAL(28, 2)) AS DECIMAL(38, 8))) AS net FROM pooled_flows
),
pooled_capital AS (
  SELECT date, CAST(sum(rwa) AS DOUBLE) AS r, CAST(sum(cet1) AS DOUBLE) AS c, CAST(sum(tier1) AS DOUBLE) AS t,
    CAST(sum(total_capital) AS DOUBLE) AS k
  FROM cap_daily GROUP BY date
)
SELECT date, CAST(net AS DOUBLE) AS net_outflows,
  CASE WHEN net = 0 THEN 'inf'::DOUBLE WHEN net IS NOT NULL THEN 1e9 / CAST(net AS DOUBLE) END AS lcr,
  CASE WHEN rsf <> 0 THEN CAST(asf AS DOUBLE) / CAST(rsf AS DOUBLE) END AS nsfr,
  CASE WHEN r <> 0 THEN c / r WHEN c > 0 THEN 'inf'::DOUBLE WHEN c < 0 THEN '-inf'::DOUBLE END AS cet1_ratio,
  CASE WHEN r <> 0 THEN t / r WHEN t > 0 THEN 'inf'::DOUBLE WHEN t < 0 THEN '-inf'::DOUBLE END AS tier1_ratio,
  CASE WHEN r <> 0 THEN k / r WHEN k > 0 THEN 'inf'::DOUBLE WHEN k < 0 THEN '-inf'::DOUBLE END AS total_capital_ratio
FROM pooled_net FULL JOIN pooled_capital USING (date)
