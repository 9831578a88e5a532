SELECT id, scenario_id, direction, CAST(CASE WHEN direction = 'inflow' THEN amount ELSE -amount END AS DECIMAL(18, 2)) AS signed_amount FROM cf_raw
