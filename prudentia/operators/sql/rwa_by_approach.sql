, g AS (SELECT scenario_id, approach, CAST(sum(rwa_amount) AS DOUBLE) AS rwa FROM rw GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY scenario_id ORDER BY rwa DESC, approach) AS INTEGER) AS rank FROM g
