SELECT scenario_id, date, lcr, nsfr FROM daily_ratios
