SELECT scenario_id, date, CAST(inflows AS DOUBLE) AS inflows, CAST(outflows AS DOUBLE) AS outflows,
  CAST(capped AS DOUBLE) AS capped_inflows, CAST(net AS DOUBLE) AS net_outflows, hqla, lcr,
  CAST(inflows - outflows AS DOUBLE) AS net_cashflow
FROM daily_ratios
