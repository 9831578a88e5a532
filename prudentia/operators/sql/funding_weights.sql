SELECT id, scenario_id, date, product, direction,
  CASE WHEN direction = 'inflow' THEN CAST(amount * asf_factor AS DOUBLE) ELSE 0.0 END AS asf,
  CASE WHEN direction = 'outflow' THEN CAST(amount * rsf_factor AS DOUBLE) ELSE 0.0 END AS rsf
FROM cf_raw
