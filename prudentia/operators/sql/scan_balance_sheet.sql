SELECT id, date, item, amount, scenario_id FROM bs_raw
