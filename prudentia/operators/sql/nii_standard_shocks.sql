SELECT scenario_id, shock_name, CAST(p0 * b0 / 10000 AS DOUBLE) AS delta_nii FROM pv, shocks
