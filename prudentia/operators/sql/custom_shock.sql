, curves AS (SELECT * FROM shocks UNION ALL SELECT 'Reset', 0, 0, 0, 0, 0)
SELECT scenario_id, shock_name AS curve_name,
  CAST((p0 * b0 + p1 * b1 + p2 * b2 + p3 * b3 + p4 * b4) / 10000 AS DOUBLE) AS delta_eve,
  CAST((p0 * b0 + p1 * b1 + p2 * b2 + p3 * b3 + p4 * b4) / 10000 AS DOUBLE) AS delta_nii
FROM pv, curves
