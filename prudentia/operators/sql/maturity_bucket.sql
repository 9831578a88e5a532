SELECT id, scenario_id, date, CAST(maturity_date - date AS INTEGER) AS days,
  CASE WHEN maturity_date - date BETWEEN 0 AND 7 THEN '0-7d'
       WHEN maturity_date - date BETWEEN 8 AND 30 THEN '8-30d'
       WHEN maturity_date - date BETWEEN 31 AND 90 THEN '31-90d'
       WHEN maturity_date - date BETWEEN 91 AND 180 THEN '91-180d'
       WHEN maturity_date - date BETWEEN 181 AND 365 THEN '181-365d'
       ELSE '>1y' END AS bucket
FROM cf_raw
