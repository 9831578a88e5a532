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
, grid AS (
  SELECT s.i AS shock_bps, CAST(r.i / 10 AS DECIMAL(3, 2)) AS retail, CAST(w.i / 10 AS DECIMAL(3, 2)) AS wholesale,
    CAST(k.i / 10 AS DECIMAL(3, 2)) AS rwa_stress
  FROM (VALUES (-200), (200)) s(i), (VALUES (1), (2), (3)) r(i), (VALUES (2), (4)) w(i), (VALUES (0), (1), (2)) k(i)
), j AS (
  SELECT b.scenario_id, g.*, b.base_lcr, b.base_nsfr, b.base_cet1, b.base_tier1,
    CASE WHEN pv.total_pv01 IS NOT NULL THEN CAST(pv.total_pv01 * g.shock_bps / 10000 AS DOUBLE) END AS delta_eve,
    CASE WHEN liq.total_gap IS NOT NULL THEN CAST(liq.total_gap * g.shock_bps / 10000 AS DOUBLE) END AS delta_nii
  FROM b, grid g
  LEFT JOIN pv ON pv.scenario_id IS NOT DISTINCT FROM b.scenario_id
  LEFT JOIN liq ON liq.scenario_id IS NOT DISTINCT FROM b.scenario_id
)
SELECT scenario_id, CAST(shock_bps AS INTEGER) AS shock_bps, retail, wholesale, rwa_stress,
  CASE WHEN isnan(base_lcr * CAST(1 - retail - wholesale / 2 AS DOUBLE)) THEN NULL ELSE base_lcr * CAST(1 - retail - wholesale / 2 AS DOUBLE) END AS stressed_lcr,
  CASE WHEN isnan(base_nsfr * CAST(1 - wholesale AS DOUBLE)) THEN NULL ELSE base_nsfr * CAST(1 - wholesale AS DOUBLE) END AS stressed_nsfr,
  base_cet1 / CAST(1 + rwa_stress AS DOUBLE) AS stressed_cet1,
  base_tier1 / CAST(1 + rwa_stress AS DOUBLE) AS stressed_tier1,
  delta_eve, delta_nii
FROM j
