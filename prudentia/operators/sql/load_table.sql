SELECT id, date, product, counterparty, maturity_date, bucket, amount, direction, hqlatype, asf_factor, rsf_factor, scenario_id FROM cf_raw
