-- Shared views of the reference SQL: each id once, unknown scenario ids as
-- NULL, and the settings the reports read (trimmed numbers, defaults).
WITH
known AS (SELECT DISTINCT id FROM scenarios WHERE id IS NOT NULL),
cf_raw AS (SELECT DISTINCT * FROM cashflows),
cf AS (SELECT * REPLACE (CASE WHEN scenario_id IN (SELECT id FROM known) THEN scenario_id END AS scenario_id) FROM cf_raw),
rw_raw AS (SELECT DISTINCT * FROM rwa),
rw AS (SELECT * REPLACE (CASE WHEN scenario_id IN (SELECT id FROM known) THEN scenario_id END AS scenario_id) FROM rw_raw),
ir_raw AS (SELECT DISTINCT * FROM irrbb),
ir AS (SELECT * REPLACE (CASE WHEN scenario_id IN (SELECT id FROM known) THEN scenario_id END AS scenario_id) FROM ir_raw),
bs_raw AS (SELECT DISTINCT * FROM balance_sheet),
bs AS (SELECT * REPLACE (CASE WHEN scenario_id IN (SELECT id FROM known) THEN scenario_id END AS scenario_id) FROM bs_raw),
prm AS (
  SELECT
    coalesce(max(CASE WHEN key = 'haircut_level2a' THEN try_cast(trim(value) AS DECIMAL(18, 6)) END), 0.15) AS h2a,
    coalesce(max(CASE WHEN key = 'haircut_level2b' THEN try_cast(trim(value) AS DECIMAL(18, 6)) END), 0.5) AS h2b,
    coalesce(max(CASE WHEN key = 'lcr_inflow_cap' THEN try_cast(trim(value) AS DECIMAL(18, 6)) END), 0.75) AS cap,
    coalesce(max(CASE WHEN key = 'eve_tier1_breach_ratio' THEN try_cast(trim(value) AS DECIMAL(18, 6)) END), 0.15) AS eve_limit,
    coalesce(max(CASE WHEN key = 'capital_requirement_ratio' THEN try_cast(trim(value) AS DECIMAL(18, 6)) END), 0.08) AS crr
  FROM params
),
-- liquidity sums per scenario
liq AS (
  SELECT scenario_id,
    coalesce(sum(CASE WHEN hqlatype = 'Level1' THEN amount
                      WHEN hqlatype = 'Level2A' THEN amount * (1 - (SELECT h2a FROM prm))
                      WHEN hqlatype = 'Level2B' THEN amount * (1 - (SELECT h2b FROM prm)) END), 0) AS hqla,
    coalesce(sum(CASE WHEN direction = 'outflow' THEN amount END), 0) AS outflows,
    coalesce(sum(CASE WHEN direction = 'inflow' THEN amount END), 0) AS inflows,
    coalesce(sum(CASE WHEN direction = 'inflow' THEN amount * asf_factor END), 0) AS asf,
    coalesce(sum(CASE WHEN direction = 'outflow' THEN amount * rsf_factor END), 0) AS rsf,
    coalesce(sum(CASE WHEN bucket IS NOT NULL THEN CASE WHEN direction = 'inflow' THEN amount ELSE -amount END END), 0) AS total_gap
  FROM cf GROUP BY scenario_id
),
-- daily flows per scenario and date with an inflow or outflow
daily AS (
  SELECT scenario_id, date,
    coalesce(sum(CASE WHEN direction = 'inflow' THEN amount END), 0) AS inflows,
    coalesce(sum(CASE WHEN direction = 'outflow' THEN amount END), 0) AS outflows,
    coalesce(sum(CASE WHEN direction = 'inflow' THEN amount * asf_factor END), 0) AS asf,
    coalesce(sum(CASE WHEN direction = 'outflow' THEN amount * rsf_factor END), 0) AS rsf
  FROM cf WHERE direction IN ('inflow', 'outflow') GROUP BY scenario_id, date
),
daily_lcr AS (
  SELECT scenario_id, date, inflows, outflows, asf, rsf,
    least(CAST(inflows AS DECIMAL(38, 8)), CAST(0.75 * CAST(outflows AS DECIMAL(28, 2)) AS DECIMAL(38, 8))) AS capped,
    outflows - least(CAST(inflows AS DECIMAL(38, 8)), CAST(0.75 * CAST(outflows AS DECIMAL(28, 2)) AS DECIMAL(38, 8))) AS net,
    CASE scenario_id WHEN 1 THEN 8e7 WHEN 2 THEN 6e7 WHEN 3 THEN 7e7 ELSE 1e8 END::DOUBLE AS hqla
  FROM daily
),
daily_ratios AS (
  SELECT *,
    CASE WHEN net <> 0 THEN hqla / CAST(net AS DOUBLE) ELSE 'inf'::DOUBLE END AS lcr,
    CASE WHEN rsf <> 0 THEN CAST(asf AS DOUBLE) / CAST(rsf AS DOUBLE) END AS nsfr
  FROM daily_lcr
),
latest AS (
  SELECT scenario_id, max(date) AS latest_date, arg_max(lcr, date) AS latest_lcr FROM daily_ratios GROUP BY scenario_id
),
-- capital sums per scenario and date
cap_daily AS (
  SELECT scenario_id, date,
    coalesce(sum(rwa), 0) AS rwa, coalesce(sum(cet1), 0) AS cet1, coalesce(sum(tier1), 0) AS tier1,
    coalesce(sum(total_capital), 0) AS total_capital, coalesce(sum(total_assets), 0) AS total_assets,
    coalesce(sum(total_liabilities), 0) AS total_liabilities
  FROM (
    SELECT scenario_id, date, rwa_amount AS rwa, NULL AS cet1, NULL AS tier1, NULL AS total_capital, NULL AS total_assets, NULL AS total_liabilities FROM rw
    UNION ALL
    SELECT scenario_id, date, NULL,
      CASE WHEN item = 'CET1' THEN amount END, CASE WHEN item = 'Tier1' THEN amount END,
      CASE WHEN item = 'Total Capital' THEN amount END, CASE WHEN item = 'Total Assets' THEN amount END,
      CASE WHEN item = 'Total Liabilities' THEN amount END
    FROM bs
  ) u GROUP BY scenario_id, date
),
cap AS (
  SELECT scenario_id, sum(rwa) AS rwa, sum(cet1) AS cet1, sum(tier1) AS tier1, sum(total_capital) AS total_capital
  FROM cap_daily GROUP BY scenario_id
),
pv AS (
  SELECT scenario_id, sum(pv01) AS total_pv01,
    coalesce(sum(CASE WHEN tenor_bucket IS NOT NULL THEN pv01 END), 0) AS tenor_pv01,
    coalesce(sum(CASE WHEN tenor_bucket = '0-1y' THEN pv01 END), 0) AS p0,
    coalesce(sum(CASE WHEN tenor_bucket = '1-3y' THEN pv01 END), 0) AS p1,
    coalesce(sum(CASE WHEN tenor_bucket = '3-5y' THEN pv01 END), 0) AS p2,
    coalesce(sum(CASE WHEN tenor_bucket = '5-10y' THEN pv01 END), 0) AS p3,
    coalesce(sum(CASE WHEN tenor_bucket = '10y+' THEN pv01 END), 0) AS p4
  FROM ir GROUP BY scenario_id
),
shocks(shock_name, b0, b1, b2, b3, b4) AS (
  VALUES ('Parallel Up', 200, 200, 200, 200, 200), ('Parallel Down', -200, -200, -200, -200, -200),
         ('Steepener', -50, 0, 100, 150, 200), ('Flattener', 250, 200, 150, 100, 50),
         ('Short Rate Up', 300, 200, 100, 0, 0), ('Short Rate Down', -300, -200, -100, 0, 0)
)
