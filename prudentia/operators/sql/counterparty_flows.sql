, c AS (
  SELECT scenario_id, counterparty,
    coalesce(sum(CASE WHEN direction = 'inflow' THEN amount END), 0) AS inflows,
    coalesce(sum(CASE WHEN direction = 'outflow' THEN amount END), 0) AS outflows
  FROM cf WHERE direction IN ('inflow', 'outflow') GROUP BY scenario_id, counterparty
), t AS (
  SELECT *, sum(outflows) OVER (PARTITION BY scenario_id) AS total_outflows FROM c
)
SELECT scenario_id, counterparty,
  CAST(inflows AS DOUBLE) AS inflows, CAST(outflows AS DOUBLE) AS outflows,
  CAST(inflows - outflows AS DOUBLE) AS net_flow,
  CASE WHEN total_outflows <> 0 THEN CAST(outflows AS DOUBLE) / CAST(total_outflows AS DOUBLE) END AS outflow_share
FROM t
