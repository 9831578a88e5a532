, positions AS (
  SELECT scenario_id, CAST(cashflow AS DOUBLE) AS c, maturity_date - date AS days,
    CASE WHEN maturity_date - date <= 365 THEN 0 WHEN maturity_date - date <= 1095 THEN 1
         WHEN maturity_date - date <= 1825 THEN 2 WHEN maturity_date - date <= 3650 THEN 3 ELSE 4 END AS tenor
  FROM ir
),
priced AS (
  SELECT scenario_id, shock_name,
    coalesce(sum(CASE WHEN days > 0 THEN c * exp(-(0.01 + 0.0025 * tenor)::DOUBLE * days / 365) END), 0) AS base_value,
    coalesce(sum(CASE WHEN days > 0 THEN c * exp(-((0.01 + 0.0025 * tenor)::DOUBLE
      + (CASE tenor WHEN 0 THEN b0 WHEN 1 THEN b1 WHEN 2 THEN b2 WHEN 3 THEN b3 ELSE b4 END) / 10000) * days / 365) END), 0) AS shocked_value
  FROM positions CROSS JOIN shocks GROUP BY scenario_id, shock_name
),
tier AS (SELECT scenario_id, CAST(sum(amount) AS DOUBLE) AS t FROM bs WHERE item = 'Tier1' GROUP BY scenario_id),
tested AS (
  SELECT priced.*, shocked_value - base_value AS delta_eve, coalesce(t, 0) AS tier1,
    CASE WHEN t > 0 THEN greatest(0, base_value - shocked_value) / t ELSE 0 END AS loss_ratio
  FROM priced LEFT JOIN tier ON priced.scenario_id IS NOT DISTINCT FROM tier.scenario_id
)
SELECT scenario_id, shock_name, base_value, shocked_value, delta_eve, tier1, loss_ratio,
  loss_ratio > (SELECT eve_limit FROM prm) AS breach
FROM tested
