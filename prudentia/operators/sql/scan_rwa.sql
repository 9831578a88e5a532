SELECT id, date, exposure_id, asset_class, approach, amount, risk_weight, rwa_amount, capital_requirement, scenario_id FROM rw_raw
