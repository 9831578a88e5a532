, points(tenor_days) AS (VALUES (365), (1095), (1825), (3650), (10950)),
neighbours AS (
  SELECT tenor_days, lag(tenor_days) OVER (ORDER BY tenor_days) AS lower, lead(tenor_days) OVER (ORDER BY tenor_days) AS upper FROM points
),
shares AS (
  SELECT ir.scenario_id, tenor_days, cashflow::DOUBLE AS cashflow, pv01::DOUBLE AS pv01, least(greatest(date_diff('day', date, maturity_date), 365), 10950) AS days, lower, upper
  FROM ir CROSS JOIN neighbours
),
weighted AS (
  SELECT *, CASE
    WHEN days = tenor_days THEN 1
    WHEN days > lower AND days < tenor_days THEN (days - lower) / (tenor_days - lower)
    WHEN days > tenor_days AND days < upper THEN (upper - days) / (upper - tenor_days)
    ELSE 0 END AS share
  FROM shares
)
SELECT scenario_id, tenor_days, sum(share * cashflow) AS cashflow, sum(share * pv01) AS pv01 FROM weighted GROUP BY scenario_id, tenor_days
