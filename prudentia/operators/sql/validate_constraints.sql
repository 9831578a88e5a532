, v AS (
  SELECT 'cashflows' AS table_name, 'not_null:date' AS rule, count(*) FILTER (WHERE date IS NULL) AS violations FROM cf_raw
  UNION ALL SELECT 'cashflows', 'not_null:product', count(*) FILTER (WHERE product IS NULL) FROM cf_raw
  UNION ALL SELECT 'cashflows', 'not_null:counterparty', count(*) FILTER (WHERE counterparty IS NULL) FROM cf_raw
  UNION ALL SELECT 'cashflows', 'not_null:amount', count(*) FILTER (WHERE amount IS NULL) FROM cf_raw
  UNION ALL SELECT 'cashflows', 'not_null:direction', count(*) FILTER (WHERE direction IS NULL) FROM cf_raw
  UNION ALL SELECT 'cashflows', 'not_null:hqlatype', count(*) FILTER (WHERE hqlatype IS NULL) FROM cf_raw
  UNION ALL SELECT 'cashflows', 'domain:direction', count(*) FILTER (WHERE direction NOT IN ('inflow', 'outflow')) FROM cf_raw
  UNION ALL SELECT 'cashflows', 'domain:hqlatype', count(*) FILTER (WHERE hqlatype NOT IN ('Level1', 'Level2A', 'Level2B', 'None')) FROM cf_raw
  UNION ALL SELECT 'cashflows', 'length:product', count(*) FILTER (WHERE length(product) > 50) FROM cf_raw
  UNION ALL SELECT 'cashflows', 'length:counterparty', count(*) FILTER (WHERE length(counterparty) > 50) FROM cf_raw
  UNION ALL SELECT 'cashflows', 'length:bucket', count(*) FILTER (WHERE length(bucket) > 20) FROM cf_raw
  UNION ALL SELECT 'cashflows', 'length:direction', count(*) FILTER (WHERE length(direction) > 10) FROM cf_raw
  UNION ALL SELECT 'cashflows', 'length:hqlatype', count(*) FILTER (WHERE length(hqlatype) > 20) FROM cf_raw
  UNION ALL SELECT 'cashflows', 'primary_key', (SELECT count(*) FROM cashflows) - (SELECT count(DISTINCT id) FROM cashflows)
  UNION ALL SELECT 'cashflows', 'foreign_key:scenario_id', count(*) FILTER (WHERE scenario_id IS NOT NULL AND scenario_id NOT IN (SELECT id FROM known)) FROM cf_raw
  UNION ALL SELECT 'rwa', 'not_null:id', count(*) FILTER (WHERE id IS NULL) FROM rw_raw
  UNION ALL SELECT 'rwa', 'not_null:date', count(*) FILTER (WHERE date IS NULL) FROM rw_raw
  UNION ALL SELECT 'rwa', 'not_null:exposure_id', count(*) FILTER (WHERE exposure_id IS NULL) FROM rw_raw
  UNION ALL SELECT 'rwa', 'not_null:asset_class', count(*) FILTER (WHERE asset_class IS NULL) FROM rw_raw
  UNION ALL SELECT 'rwa', 'not_null:approach', count(*) FILTER (WHERE approach IS NULL) FROM rw_raw
  UNION ALL SELECT 'rwa', 'not_null:amount', count(*) FILTER (WHERE amount IS NULL) FROM rw_raw
  UNION ALL SELECT 'rwa', 'not_null:risk_weight', count(*) FILTER (WHERE risk_weight IS NULL) FROM rw_raw
  UNION ALL SELECT 'rwa', 'not_null:rwa_amount', count(*) FILTER (WHERE rwa_amount IS NULL) FROM rw_raw
  UNION ALL SELECT 'rwa', 'not_null:capital_requirement', count(*) FILTER (WHERE capital_requirement IS NULL) FROM rw_raw
  UNION ALL SELECT 'rwa', 'domain:approach', count(*) FILTER (WHERE approach NOT IN ('STD', 'IRB')) FROM rw_raw
  UNION ALL SELECT 'rwa', 'length:exposure_id', count(*) FILTER (WHERE length(exposure_id) > 50) FROM rw_raw
  UNION ALL SELECT 'rwa', 'length:asset_class', count(*) FILTER (WHERE length(asset_class) > 50) FROM rw_raw
  UNION ALL SELECT 'rwa', 'length:approach', count(*) FILTER (WHERE length(approach) > 20) FROM rw_raw
  UNION ALL SELECT 'rwa', 'primary_key', (SELECT count(*) FROM rwa) - (SELECT count(DISTINCT id) FROM rwa)
  UNION ALL SELECT 'rwa', 'foreign_key:scenario_id', count(*) FILTER (WHERE scenario_id IS NOT NULL AND scenario_id NOT IN (SELECT id FROM known)) FROM rw_raw
  UNION ALL SELECT 'irrbb', 'not_null:date', count(*) FILTER (WHERE date IS NULL) FROM ir_raw
  UNION ALL SELECT 'irrbb', 'not_null:instrument', count(*) FILTER (WHERE instrument IS NULL) FROM ir_raw
  UNION ALL SELECT 'irrbb', 'not_null:cashflow', count(*) FILTER (WHERE cashflow IS NULL) FROM ir_raw
  UNION ALL SELECT 'irrbb', 'not_null:maturity_date', count(*) FILTER (WHERE maturity_date IS NULL) FROM ir_raw
  UNION ALL SELECT 'irrbb', 'not_null:pv01', count(*) FILTER (WHERE pv01 IS NULL) FROM ir_raw
  UNION ALL SELECT 'irrbb', 'length:instrument', count(*) FILTER (WHERE length(instrument) > 50) FROM ir_raw
  UNION ALL SELECT 'irrbb', 'length:tenor_bucket', count(*) FILTER (WHERE length(tenor_bucket) > 20) FROM ir_raw
  UNION ALL SELECT 'irrbb', 'primary_key', (SELECT count(*) FROM irrbb) - (SELECT count(DISTINCT id) FROM irrbb)
  UNION ALL SELECT 'irrbb', 'foreign_key:scenario_id', count(*) FILTER (WHERE scenario_id IS NOT NULL AND scenario_id NOT IN (SELECT id FROM known)) FROM ir_raw
  UNION ALL SELECT 'balance_sheet', 'not_null:date', count(*) FILTER (WHERE date IS NULL) FROM bs_raw
  UNION ALL SELECT 'balance_sheet', 'not_null:item', count(*) FILTER (WHERE item IS NULL) FROM bs_raw
  UNION ALL SELECT 'balance_sheet', 'not_null:amount', count(*) FILTER (WHERE amount IS NULL) FROM bs_raw
  UNION ALL SELECT 'balance_sheet', 'length:item', count(*) FILTER (WHERE length(item) > 50) FROM bs_raw
  UNION ALL SELECT 'balance_sheet', 'primary_key', (SELECT count(*) FROM balance_sheet) - (SELECT count(DISTINCT id) FROM balance_sheet)
  UNION ALL SELECT 'balance_sheet', 'foreign_key:scenario_id', count(*) FILTER (WHERE scenario_id IS NOT NULL AND scenario_id NOT IN (SELECT id FROM known)) FROM bs_raw
  UNION ALL SELECT 'scenarios', 'not_null:name', count(*) FILTER (WHERE name IS NULL) FROM (SELECT DISTINCT * FROM scenarios)
  UNION ALL SELECT 'scenarios', 'length:name', count(*) FILTER (WHERE length(name) > 50) FROM (SELECT DISTINCT * FROM scenarios)
  UNION ALL SELECT 'scenarios', 'primary_key', (SELECT count(*) FROM scenarios) - (SELECT count(DISTINCT id) FROM scenarios)
  UNION ALL SELECT 'params', 'not_null:key', count(*) FILTER (WHERE key IS NULL) FROM (SELECT DISTINCT * FROM params)
  UNION ALL SELECT 'params', 'not_null:value', count(*) FILTER (WHERE value IS NULL) FROM (SELECT DISTINCT * FROM params)
  UNION ALL SELECT 'params', 'length:key', count(*) FILTER (WHERE length(key) > 50) FROM (SELECT DISTINCT * FROM params)
  UNION ALL SELECT 'params', 'length:value', count(*) FILTER (WHERE length(value) > 100) FROM (SELECT DISTINCT * FROM params)
  UNION ALL SELECT 'params', 'primary_key', (SELECT count(*) FROM params) - (SELECT count(DISTINCT key) FROM params)
)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM v
