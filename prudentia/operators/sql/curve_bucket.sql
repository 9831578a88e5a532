SELECT id, scenario_id, CAST(maturity_date - date AS INTEGER) AS days,
  CASE WHEN maturity_date IS NULL THEN '10y+'
       WHEN maturity_date - date <= 7 THEN '0-1y'
       WHEN maturity_date - date <= 30 THEN '1-3y'
       WHEN maturity_date - date <= 90 THEN '3-5y'
       WHEN maturity_date - date <= 180 THEN '5-10y'
       ELSE '10y+' END AS tenor,
  CAST(CASE WHEN direction = 'inflow' THEN amount ELSE -amount END AS DECIMAL(18, 2)) AS signed_amount
FROM cf_raw
