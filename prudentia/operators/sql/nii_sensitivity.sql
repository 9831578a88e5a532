SELECT scenario_id, CAST(g.b AS INTEGER) AS shock_bps, CAST(total_gap AS DOUBLE) AS total_gap,
  CAST(total_gap * g.b / 10000 AS DOUBLE) AS delta_nii
FROM liq, (SELECT i AS b FROM range(-300, 301, 25) t(i)) g
