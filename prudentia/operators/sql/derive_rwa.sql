, d AS (
  SELECT id, exposure_id, rwa_amount AS stored_rwa, capital_requirement AS stored_req,
    CAST(round(amount * risk_weight, 2) AS DECIMAL(18, 2)) AS rwa_amount,
    CAST(round(amount * risk_weight * (SELECT crr FROM prm), 2) AS DECIMAL(18, 2)) AS capital_requirement
  FROM rw_raw
)
SELECT id, exposure_id, rwa_amount, capital_requirement,
  rwa_amount IS NOT DISTINCT FROM stored_rwa AND capital_requirement IS NOT DISTINCT FROM stored_req AS matches_stored
FROM d
