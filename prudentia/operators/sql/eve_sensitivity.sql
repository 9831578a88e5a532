SELECT scenario_id, CAST(g.b AS INTEGER) AS shock_bps, CAST(total_pv01 AS DOUBLE) AS total_pv01,
  CAST(total_pv01 * g.b / 10000 AS DOUBLE) AS delta_eve
FROM pv, (SELECT i AS b FROM range(-300, 301, 25) t(i)) g
