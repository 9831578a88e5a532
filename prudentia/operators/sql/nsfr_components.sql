SELECT scenario_id, 'asf' AS side, product, CAST(coalesce(sum(amount * asf_factor), 0) AS DOUBLE) AS value
FROM cf WHERE direction = 'inflow' GROUP BY scenario_id, product
UNION ALL
SELECT scenario_id, 'rsf', product, CAST(coalesce(sum(amount * rsf_factor), 0) AS DOUBLE)
FROM cf WHERE direction = 'outflow' GROUP BY scenario_id, product
