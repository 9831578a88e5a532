, lv AS (
  SELECT scenario_id, hqlatype, sum(amount) AS pre,
    sum(amount * (1 - CASE hqlatype WHEN 'Level1' THEN 0 WHEN 'Level2A' THEN (SELECT h2a FROM prm) ELSE (SELECT h2b FROM prm) END)) AS post
  FROM cf WHERE hqlatype IN ('Level1', 'Level2A', 'Level2B') GROUP BY scenario_id, hqlatype
), sh AS (
  SELECT scenario_id, hqlatype, CAST(pre AS DOUBLE) AS pre_haircut, CAST(post AS DOUBLE) AS post_haircut,
    CASE WHEN sum(pre) OVER (PARTITION BY scenario_id) <> 0 THEN CAST(pre AS DOUBLE) / CAST(sum(pre) OVER (PARTITION BY scenario_id) AS DOUBLE) END AS pre_share,
    CASE WHEN sum(post) OVER (PARTITION BY scenario_id) <> 0 THEN CAST(post AS DOUBLE) / CAST(sum(post) OVER (PARTITION BY scenario_id) AS DOUBLE) END AS post_share
  FROM lv
)
SELECT *, CAST(round_even(pre_share * 100, 0) AS INTEGER) AS pre_pct, CAST(round_even(post_share * 100, 0) AS INTEGER) AS post_pct FROM sh
