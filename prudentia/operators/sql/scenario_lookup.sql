SELECT name, max(id) AS scenario_id, arg_max(description, id) AS description, count(*) AS name_count
FROM scenarios WHERE name IS NOT NULL GROUP BY name
