, h AS (
  SELECT id, scenario_id, hqlatype, amount,
    CASE hqlatype WHEN 'Level1' THEN 0 WHEN 'Level2A' THEN (SELECT h2a FROM prm) ELSE (SELECT h2b FROM prm) END AS haircut
  FROM cf_raw WHERE hqlatype IN ('Level1', 'Level2A', 'Level2B')
)
SELECT id, scenario_id, hqlatype, CAST(amount AS DOUBLE) AS amount, CAST(haircut AS DOUBLE) AS haircut,
  CAST(amount * (1 - haircut) AS DOUBLE) AS hqla_value
FROM h
