, labels(table_name, column_name, new_value) AS (
  VALUES
    ('cashflows', 'direction', 'inflow'), ('cashflows', 'direction', 'outflow'),
    ('cashflows', 'counterparty', 'retail'), ('cashflows', 'counterparty', 'wholesale'), ('cashflows', 'counterparty', 'interbank'), ('cashflows', 'counterparty', 'sovereign'), ('cashflows', 'counterparty', 'corporate'),
    ('cashflows', 'hqlatype', 'Level1'), ('cashflows', 'hqlatype', 'Level2A'), ('cashflows', 'hqlatype', 'Level2B'), ('cashflows', 'hqlatype', 'None'),
    ('cashflows', 'product', 'loan'), ('cashflows', 'product', 'deposit'), ('cashflows', 'product', 'bond'), ('cashflows', 'product', 'repo'), ('cashflows', 'product', 'derivative'), ('cashflows', 'product', 'credit_line'), ('cashflows', 'product', 'covered_bond'),
    ('cashflows', 'bucket', '7d'), ('cashflows', 'bucket', '30d'), ('cashflows', 'bucket', '90d'), ('cashflows', 'bucket', '180d'), ('cashflows', 'bucket', '1y'), ('cashflows', 'bucket', '>1y'),
    ('rwa', 'approach', 'STD'), ('rwa', 'approach', 'IRB'),
    ('rwa', 'asset_class', 'mortgage'), ('rwa', 'asset_class', 'corporate'), ('rwa', 'asset_class', 'sovereign'), ('rwa', 'asset_class', 'retail'), ('rwa', 'asset_class', 'bank'), ('rwa', 'asset_class', 'equity'), ('rwa', 'asset_class', 'specialised_lending'),
    ('irrbb', 'tenor_bucket', '0-1y'), ('irrbb', 'tenor_bucket', '1-3y'), ('irrbb', 'tenor_bucket', '3-5y'), ('irrbb', 'tenor_bucket', '5-10y'), ('irrbb', 'tenor_bucket', '10y+'),
    ('balance_sheet', 'item', 'CET1'), ('balance_sheet', 'item', 'Tier1'), ('balance_sheet', 'item', 'Total Capital'), ('balance_sheet', 'item', 'Total Assets'), ('balance_sheet', 'item', 'Total Liabilities'), ('balance_sheet', 'item', 'AT1'), ('balance_sheet', 'item', 'Tier2')
),
stored AS (
  SELECT 'cashflows' AS table_name, id, 'direction' AS column_name, direction AS old_value FROM cashflows UNION ALL
  SELECT 'cashflows' AS table_name, id, 'counterparty' AS column_name, counterparty AS old_value FROM cashflows UNION ALL
  SELECT 'cashflows' AS table_name, id, 'hqlatype' AS column_name, hqlatype AS old_value FROM cashflows UNION ALL
  SELECT 'cashflows' AS table_name, id, 'product' AS column_name, product AS old_value FROM cashflows UNION ALL
  SELECT 'cashflows' AS table_name, id, 'bucket' AS column_name, bucket AS old_value FROM cashflows UNION ALL
  SELECT 'rwa' AS table_name, id, 'approach' AS column_name, approach AS old_value FROM rwa UNION ALL
  SELECT 'rwa' AS table_name, id, 'asset_class' AS column_name, asset_class AS old_value FROM rwa UNION ALL
  SELECT 'irrbb' AS table_name, id, 'tenor_bucket' AS column_name, tenor_bucket AS old_value FROM irrbb UNION ALL
  SELECT 'balance_sheet' AS table_name, id, 'item' AS column_name, item AS old_value FROM balance_sheet
)
SELECT DISTINCT table_name, id, column_name, old_value, new_value
FROM stored JOIN labels USING (table_name, column_name)
WHERE old_value <> new_value
  AND translate(regexp_replace(old_value, '[\s\x0B\x{85}\pZ]', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    = lower(replace(new_value, ' ', ''))
