, t1 AS (SELECT scenario_id, coalesce(sum(CASE WHEN item = 'Tier1' THEN amount END), 0) AS tier1 FROM bs GROUP BY scenario_id),
sids AS (SELECT DISTINCT scenario_id FROM ir UNION SELECT DISTINCT scenario_id FROM cf UNION SELECT DISTINCT scenario_id FROM bs),
s AS (
  SELECT sids.scenario_id, coalesce(pv.total_pv01, 0) AS total_pv01, coalesce(liq.total_gap, 0) AS total_gap, coalesce(t1.tier1, 0) AS tier1
  FROM sids
  LEFT JOIN pv ON pv.scenario_id IS NOT DISTINCT FROM sids.scenario_id
  LEFT JOIN liq ON liq.scenario_id IS NOT DISTINCT FROM sids.scenario_id
  LEFT JOIN t1 ON t1.scenario_id IS NOT DISTINCT FROM sids.scenario_id
),
m AS (
  SELECT scenario_id, total_pv01, tier1,
    max(total_pv01 * b) / 10000 AS max_eve, max(total_gap * b) / 10000 AS max_nii
  FROM s, (SELECT i AS b FROM range(-300, 301, 100) t(i)) g GROUP BY scenario_id, total_pv01, tier1
)
SELECT scenario_id, CAST(total_pv01 AS DOUBLE) AS total_pv01, CAST(max_eve AS DOUBLE) AS max_eve, CAST(max_nii AS DOUBLE) AS max_nii,
  CAST(tier1 AS DOUBLE) AS tier1,
  CASE WHEN tier1 > 0 THEN CAST(max_eve AS DOUBLE) / CAST(tier1 AS DOUBLE) ELSE 0.0 END AS eve_pct_tier1,
  CASE WHEN tier1 > 0 THEN max_eve > (SELECT eve_limit FROM prm) * tier1 ELSE 0 > (SELECT eve_limit FROM prm) END AS breach,
  CASE WHEN tier1 <> 0 THEN CAST(max_eve AS DOUBLE) / CAST(tier1 AS DOUBLE) WHEN max_eve > 0 THEN 'inf'::DOUBLE WHEN max_eve < 0 THEN '-inf'::DOUBLE END AS eve_ratio
FROM m
