, lv AS (
  SELECT scenario_id, 'total' AS level, NULL::VARCHAR AS approach, NULL::VARCHAR AS asset_class, sum(rwa_amount) AS rwa FROM rw GROUP BY scenario_id
  UNION ALL SELECT scenario_id, 'approach', approach, NULL, sum(rwa_amount) FROM rw GROUP BY scenario_id, approach
  UNION ALL SELECT scenario_id, 'leaf', approach, asset_class, sum(rwa_amount) FROM rw GROUP BY scenario_id, approach, asset_class
), t AS (SELECT scenario_id, rwa AS total FROM lv WHERE level = 'total')
SELECT lv.scenario_id, level, approach, asset_class, CAST(rwa AS DOUBLE) AS rwa,
  CASE WHEN t.total <> 0 THEN CAST(rwa AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
FROM lv JOIN t ON lv.scenario_id IS NOT DISTINCT FROM t.scenario_id
