SELECT id, scenario_id, CAST(maturity_date - date AS INTEGER) AS days,
  CASE WHEN maturity_date IS NULL THEN '>1y'
       WHEN maturity_date - date <= 7 THEN '0-7d'
       WHEN maturity_date - date <= 30 THEN '8-30d'
       WHEN maturity_date - date <= 90 THEN '31-90d'
       WHEN maturity_date - date <= 180 THEN '91-180d'
       WHEN maturity_date - date <= 365 THEN '181-365d'
       ELSE '>1y' END AS repricing_bucket
FROM cf_raw
