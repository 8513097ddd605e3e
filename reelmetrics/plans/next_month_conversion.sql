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
                             AND p.period = c.join_month + INTERVAL 1 MONTH) THEN 1 ELSE 0 END AS up
    FROM cohort c
),
agg AS (SELECT join_month, count(*) AS f, sum(up) AS u FROM flags GROUP BY join_month)
SELECT strftime(join_month, '%Y-%m') AS join_month, CAST(f AS BIGINT) AS free_join_members,
       CAST(u AS BIGINT) AS upgrade_members, CAST(CASE WHEN (f) > 0 THEN CAST(((20000 * (u) + (f)) // (2 * (f))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(7,2)) AS upgrade_pct
FROM agg ORDER BY join_month
