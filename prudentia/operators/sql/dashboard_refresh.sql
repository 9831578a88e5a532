, lookup AS (SELECT name, max(id) AS scenario_id FROM scenarios WHERE name IS NOT NULL GROUP BY name),
sids AS (SELECT DISTINCT scenario_id FROM lookup),
v AS (
  SELECT sids.scenario_id,
    coalesce(liq.hqla, 0) AS hqla, coalesce(liq.inflows, 0) AS inflows, coalesce(liq.outflows, 0) AS outflows,
    coalesce(liq.asf, 0) AS asf, coalesce(liq.rsf, 0) AS rsf, coalesce(cap.rwa, 0) AS rwa, coalesce(cap.cet1, 0) AS cet1,
    coalesce(cap.tier1, 0) AS tier1, coalesce(cap.total_capital, 0) AS total_capital,
    coalesce(pv.total_pv01, 0) AS total_pv01, coalesce(pv.tenor_pv01, 0) AS tenor_pv01
  FROM sids
  LEFT JOIN liq ON liq.scenario_id IS NOT DISTINCT FROM sids.scenario_id
  LEFT JOIN cap ON cap.scenario_id IS NOT DISTINCT FROM sids.scenario_id
  LEFT JOIN pv ON pv.scenario_id IS NOT DISTINCT FROM sids.scenario_id
),
r AS (
  SELECT scenario_id,
    CASE WHEN outflows - least(CAST(inflows AS DECIMAL(38, 8)), CAST((SELECT cap FROM prm) * CAST(outflows AS DECIMAL(28, 2)) AS DECIMAL(38, 8))) > 0
         THEN CAST(hqla AS DOUBLE) / CAST(outflows - least(CAST(inflows AS DECIMAL(38, 8)), CAST((SELECT cap FROM prm) * CAST(outflows AS DECIMAL(28, 2)) AS DECIMAL(38, 8))) AS DOUBLE) ELSE 'inf'::DOUBLE END AS lcr,
    CASE WHEN rsf > 0 THEN CAST(asf AS DOUBLE) / CAST(rsf AS DOUBLE) ELSE 'inf'::DOUBLE END AS nsfr,
    CASE WHEN rwa > 0 THEN CAST(cet1 AS DOUBLE) / CAST(rwa AS DOUBLE) ELSE 'inf'::DOUBLE END AS cet1_ratio,
    CASE WHEN rwa > 0 THEN CAST(total_capital AS DOUBLE) / CAST(rwa AS DOUBLE) ELSE 'inf'::DOUBLE END AS tc_ratio,
    CASE WHEN rwa > 0 THEN CAST(tier1 AS DOUBLE) / CAST(rwa AS DOUBLE) ELSE 'inf'::DOUBLE END AS t1_ratio,
    CAST(tenor_pv01 AS DOUBLE) AS pv01, CAST(total_pv01 * 200 / 10000 AS DOUBLE) AS eve, rwa
  FROM v
),
e AS (SELECT *, t1_ratio * CAST(rwa AS DOUBLE) AS t FROM r),
cards AS (
SELECT scenario_id, 'LCR' AS metric, lcr AS value, CASE WHEN lcr >= 1.0 THEN 'green' WHEN lcr >= 0.9 THEN 'amber' ELSE 'red' END AS status FROM e
UNION ALL SELECT scenario_id, 'NSFR', nsfr, CASE WHEN nsfr >= 1.0 THEN 'green' WHEN nsfr >= 0.9 THEN 'amber' ELSE 'red' END FROM e
UNION ALL SELECT scenario_id, 'CET1 Ratio', cet1_ratio, CASE WHEN cet1_ratio >= 0.07 THEN 'green' WHEN cet1_ratio >= 0.045 THEN 'amber' ELSE 'red' END FROM e
UNION ALL SELECT scenario_id, 'Total Capital Ratio', tc_ratio, CASE WHEN tc_ratio >= 0.10 THEN 'green' WHEN tc_ratio >= 0.08 THEN 'amber' ELSE 'red' END FROM e
UNION ALL SELECT scenario_id, 'Total PV01', pv01, NULL FROM e
UNION ALL SELECT scenario_id, 'Delta EVE (+200bps)', eve,
  CASE WHEN (CASE WHEN rwa > 0 AND t > 0 THEN eve / t ELSE 0.0 END) <= 0.15 THEN 'green' ELSE 'red' END FROM e
)
SELECT lookup.name, cards.scenario_id, metric, value, status FROM lookup JOIN cards ON lookup.scenario_id = cards.scenario_id
