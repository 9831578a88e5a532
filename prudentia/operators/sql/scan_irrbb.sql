SELECT id, date, instrument, cashflow, maturity_date, tenor_bucket, pv01, rate_sensitivity, scenario_id FROM ir_raw
