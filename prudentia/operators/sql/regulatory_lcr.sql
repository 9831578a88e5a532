, stocks AS (
  SELECT scenario_id, date,
    greatest(0, coalesce(sum(CASE WHEN hqlatype = 'Level1' THEN amount END), 0))::DOUBLE AS s1,
    greatest(0, coalesce(sum(CASE WHEN hqlatype = 'Level2A' THEN amount * (1 - (SELECT h2a FROM prm)) END), 0))::DOUBLE AS s2a,
    greatest(0, coalesce(sum(CASE WHEN hqlatype = 'Level2B' THEN amount * (1 - (SELECT h2b FROM prm)) END), 0))::DOUBLE AS s2b,
    coalesce(sum(CASE WHEN direction = 'inflow' AND date_diff('day', date, maturity_date) BETWEEN 0 AND 30 THEN amount END), 0)::DOUBLE AS inflows,
    coalesce(sum(CASE WHEN direction = 'outflow' AND date_diff('day', date, maturity_date) BETWEEN 0 AND 30 THEN amount END), 0)::DOUBLE AS outflows
  FROM cf GROUP BY scenario_id, date
),
-- 40% of the total for Level 2 is two thirds of Level 1; 15% of it is 3/17 of the rest
with2a AS (SELECT *, least(s2a, s1 * 2 / 3) AS a FROM stocks),
with2b AS (SELECT *, least(s2b, s1 * 2 / 3 - a, (s1 + a) * 3 / 17) AS b FROM with2a),
net AS (SELECT *, outflows - least(inflows, (SELECT cap FROM prm)::DOUBLE * outflows) AS n FROM with2b)
SELECT scenario_id, date, s1 AS level1, a AS level2a, b AS level2b, s1 + a + b AS hqla, inflows, outflows, n AS net_outflows,
  CASE WHEN n > 0 THEN (s1 + a + b) / n ELSE 'inf'::DOUBLE END AS lcr
FROM net
