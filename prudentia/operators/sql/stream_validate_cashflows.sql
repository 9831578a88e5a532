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
)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM v
