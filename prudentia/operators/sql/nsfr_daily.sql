SELECT scenario_id, date, CAST(asf AS DOUBLE) AS asf, CAST(rsf AS DOUBLE) AS rsf, nsfr FROM daily_ratios
