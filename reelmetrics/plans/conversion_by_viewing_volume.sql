-- uses curated tables
WITH cohort AS (
    SELECT m.member_id, date_trunc('month', m.join_date)::DATE AS join_month
    FROM c_members m
    WHERE m.join_date IS NOT NULL AND m.join_date < DATE '2024-12-01'
      AND EXISTS (SELECT 1 FROM c_subscription s
                  WHERE s.member_id = m.member_id AND s.is_new = 'Y' AND s.plan_id = 'F')
), paid AS (
    SELECT DISTINCT member_id, period FROM c_subscription
    WHERE plan_id IN ('B', 'P') AND member_id IS NOT NULL AND period IS NOT NULL
),
flags AS (
    SELECT c.member_id, c.join_month,
           CASE WHEN EXISTS (SELECT 1 FROM paid p WHERE p.member_id = c.member_id
                             AND p.period = c.join_month + INTERVAL 1 MONTH) THEN 1 ELSE 0 END AS up,
           (SELECT count(*) FROM c_viewing_history v WHERE v.member_id = c.member_id
              AND date_trunc('month', v.watch_date)::DATE = c.join_month) AS jv
    FROM cohort c
),
banded AS (
    SELECT CASE WHEN jv = 0 THEN '0' WHEN jv <= 2 THEN '1-2' WHEN jv <= 5 THEN '3-5' WHEN jv <= 10 THEN '6-10'
                ELSE 'over 10' END AS views_band, up
    FROM flags
),
agg AS (SELECT views_band, count(*) AS n, sum(up) AS u FROM banded GROUP BY 1)
SELECT views_band, CAST(n AS BIGINT) AS members, CAST(u AS BIGINT) AS upgraded, CAST(CASE WHEN (n) > 0 THEN CAST(((20000 * (u) + (n)) // (2 * (n))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(7,2)) AS upgrade_pct
FROM agg
