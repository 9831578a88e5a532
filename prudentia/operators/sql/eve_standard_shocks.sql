SELECT scenario_id, shock_name, CAST((p0 * b0 + p1 * b1 + p2 * b2 + p3 * b3 + p4 * b4) / 10000 AS DOUBLE) AS delta_eve
FROM pv, shocks
