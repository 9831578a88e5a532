SELECT scenario_id, bucket, CAST(sum(CASE WHEN direction = 'inflow' THEN amount ELSE -amount END) AS DECIMAL(38, 2)) AS gap
FROM cf WHERE bucket IS NOT NULL GROUP BY ALL
