, sids AS (SELECT DISTINCT scenario_id FROM cf UNION SELECT DISTINCT scenario_id FROM rw
           UNION SELECT DISTINCT scenario_id FROM ir UNION SELECT DISTINCT scenario_id FROM bs),
b AS (
  -- a matched row has non-NULL sums; an unmatched side gives NULL metrics
  SELECT sids.scenario_id, latest.latest_lcr AS base_lcr,
    CASE WHEN liq.rsf IS NOT NULL THEN CASE WHEN liq.rsf > 0 THEN CAST(liq.asf AS DOUBLE) / CAST(liq.rsf AS DOUBLE) ELSE 'inf'::DOUBLE END END AS base_nsfr,
    CASE WHEN cap.rwa IS NOT NULL THEN CASE WHEN cap.rwa > 0 THEN CAST(cap.cet1 AS DOUBLE) / CAST(cap.rwa AS DOUBLE) ELSE 'inf'::DOUBLE END END AS base_cet1,
    CASE WHEN cap.rwa IS NOT NULL THEN CASE WHEN cap.rwa > 0 THEN CAST(cap.tier1 AS DOUBLE) / CAST(cap.rwa AS DOUBLE) ELSE 'inf'::DOUBLE END END AS base_tier1,
    CAST(pv.total_pv01 * 200 / 10000 AS DOUBLE) AS delta_eve,
    CAST(liq.total_gap * 200 / 10000 AS DOUBLE) AS delta_nii
  FROM sids
  LEFT JOIN latest ON latest.scenario_id IS NOT DISTINCT FROM sids.scenario_id
  LEFT JOIN liq ON liq.scenario_id IS NOT DISTINCT FROM sids.scenario_id
  LEFT JOIN cap ON cap.scenario_id IS NOT DISTINCT FROM sids.scenario_id
  LEFT JOIN pv ON pv.scenario_id IS NOT DISTINCT FROM sids.scenario_id
)
, st AS (
SELECT scenario_id,
  base_lcr, CASE WHEN isnan(base_lcr * 0.6) THEN NULL ELSE base_lcr * 0.6 END AS stressed_lcr,
  base_nsfr, CASE WHEN isnan(base_nsfr * 0.6) THEN NULL ELSE base_nsfr * 0.6 END AS stressed_nsfr,
  base_cet1, base_cet1 / 1.1 AS stressed_cet1,
  base_tier1, base_tier1 / 1.1 AS stressed_tier1,
  delta_eve, delta_nii
FROM b
)
, rows AS (
  SELECT scenario_id, 'LCR' AS metric, base_lcr AS b, stressed_lcr AS s, true AS is_ratio, 1.0 AS scale FROM st
  UNION ALL SELECT scenario_id, 'NSFR', base_nsfr, stressed_nsfr, true, 100.0 FROM st
  UNION ALL SELECT scenario_id, 'CET1 Ratio', base_cet1, stressed_cet1, true, 100.0 FROM st
  UNION ALL SELECT scenario_id, 'Tier1 Ratio', base_tier1, stressed_tier1, true, 100.0 FROM st
  UNION ALL SELECT scenario_id, '∆EVE', delta_eve, delta_eve, false, 1.0 FROM st
  UNION ALL SELECT scenario_id, '∆NII', delta_nii, delta_nii, false, 1.0 FROM st
), ch AS (
  SELECT *, CASE WHEN is_ratio AND NOT isnan(s - b) THEN s - b END AS change FROM rows
)
SELECT scenario_id, metric, 'Base' AS condition, b AS value, change, b * scale AS display_value FROM ch
UNION ALL
SELECT scenario_id, metric, 'Stressed', s, change, s * scale FROM ch
