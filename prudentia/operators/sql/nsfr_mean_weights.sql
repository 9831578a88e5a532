, m AS (
  SELECT scenario_id, 'asf' AS side, product, sum(asf_factor) AS fs, count(asf_factor) AS fn FROM cf WHERE direction = 'inflow' GROUP BY ALL
  UNION ALL
  SELECT scenario_id, 'rsf', product, sum(rsf_factor), count(rsf_factor) FROM cf WHERE direction = 'outflow' GROUP BY ALL
)
SELECT scenario_id, side, product,
  CASE WHEN fn > 0 THEN CAST(fs AS DOUBLE) / CAST(fn AS DOUBLE) END AS mean_factor,
  CASE WHEN fn > 0 THEN CAST(trunc((fs * 100) / fn) AS INTEGER) END AS mean_pct
FROM m
