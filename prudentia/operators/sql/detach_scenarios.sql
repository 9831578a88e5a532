SELECT 'cashflows' AS table_name, r.id, c.scenario_id, r.scenario_id IS NOT NULL AND c.scenario_id IS NULL AS changed
FROM cf_raw r JOIN cf c ON r.id = c.id
UNION ALL SELECT 'rwa', r.id, c.scenario_id, r.scenario_id IS NOT NULL AND c.scenario_id IS NULL FROM rw_raw r JOIN rw c ON r.id = c.id
UNION ALL SELECT 'irrbb', r.id, c.scenario_id, r.scenario_id IS NOT NULL AND c.scenario_id IS NULL FROM ir_raw r JOIN ir c ON r.id = c.id
UNION ALL SELECT 'balance_sheet', r.id, c.scenario_id, r.scenario_id IS NOT NULL AND c.scenario_id IS NULL FROM bs_raw r JOIN bs c ON r.id = c.id
