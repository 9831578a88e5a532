SELECT scenario_id, latest_date, latest_lcr AS lcr FROM latest
