SELECT scenario_id, tenor_bucket, CAST(sum(pv01) AS DOUBLE) AS pv01 FROM ir WHERE tenor_bucket IS NOT NULL GROUP BY ALL
