, pooled_day AS (
  SELECT date, sum(inflows) AS i, sum(outflows) AS o FROM daily GROUP BY date ORDER BY date DESC LIMIT 1
),
pooled_base AS (
  SELECT
    (SELECT CASE WHEN o - least(i, 0.75 * o) = 0 THEN 'inf'::DOUBLE ELSE 1e9 / CAST(o - least(i, 0.75 * o) AS DOUBLE) END FROM pooled_day) AS lcr,
    (SELECT CASE WHEN sum(rsf) > 0 THEN CAST(sum(asf) AS DOUBLE) / CAST(sum(rsf) AS DOUBLE) ELSE 'inf'::DOUBLE END FROM liq) AS nsfr,
    (SELECT CASE WHEN sum(rwa) > 0 THEN CAST(sum(cet1) AS DOUBLE) / CAST(sum(rwa) AS DOUBLE) ELSE 'inf'::DOUBLE END FROM cap) AS cet1,
    (SELECT CASE WHEN sum(rwa) > 0 THEN CAST(sum(tier1) AS DOUBLE) / CAST(sum(rwa) AS DOUBLE) ELSE 'inf'::DOUBLE END FROM cap) AS tier1,
    (SELECT CAST(sum(total_pv01) AS DOUBLE) FROM pv) AS pv01,
    (SELECT CAST(sum(total_gap) AS DOUBLE) FROM liq) AS gap
)
SELECT lcr AS base_lcr, lcr * 0.6::DOUBLE AS stressed_lcr, nsfr AS base_nsfr, nsfr * 0.6::DOUBLE AS stressed_nsfr,
  cet1 AS base_cet1, cet1 / 1.1::DOUBLE AS stressed_cet1, tier1 AS base_tier1, tier1 / 1.1::DOUBLE AS stressed_tier1,
  pv01 * 200 / 10000 AS delta_eve, gap * 200 / 10000 AS delta_nii
FROM pooled_base
