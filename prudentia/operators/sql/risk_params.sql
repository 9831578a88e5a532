SELECT
  coalesce(max(CASE WHEN key = 'haircut_level2a' THEN try_cast(trim(value) AS DOUBLE) END), 0.15) AS haircut_level2a,
  coalesce(max(CASE WHEN key = 'haircut_level2b' THEN try_cast(trim(value) AS DOUBLE) END), 0.5) AS haircut_level2b,
  coalesce(max(CASE WHEN key = 'lcr_inflow_cap' THEN try_cast(trim(value) AS DOUBLE) END), 0.75) AS lcr_inflow_cap,
  coalesce(max(CASE WHEN key = 'eve_tier1_breach_ratio' THEN try_cast(trim(value) AS DOUBLE) END), 0.15) AS eve_tier1_breach_ratio,
  coalesce(max(CASE WHEN key = 'capital_requirement_ratio' THEN try_cast(trim(value) AS DOUBLE) END), 0.08) AS capital_requirement_ratio
FROM params
