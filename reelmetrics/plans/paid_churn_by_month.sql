-- uses curated tables
WITH held AS (
    SELECT s.member_id, s.period, arg_max(s.plan_id, p.price) AS plan_id, max(p.price) AS price
    FROM c_subscription s JOIN c_plans p ON s.plan_id = p.plan_id
    WHERE s.member_id IS NOT NULL AND s.period IS NOT NULL
    GROUP BY s.member_id, s.period
),
agg AS (
    SELECT a.period, count(*) AS paid_members, count(*) FILTER (WHERE b.plan_id = 'F') AS churned
    FROM held a JOIN held b ON a.member_id = b.member_id AND b.period = a.period + INTERVAL 1 MONTH
    WHERE a.plan_id IN ('B', 'P') GROUP BY a.period
)
SELECT period, CAST(paid_members AS BIGINT) AS paid_members, CAST(churned AS BIGINT) AS churned_members,
       CAST(CASE WHEN (paid_members) > 0 THEN CAST(((20000 * (churned) + (paid_members)) // (2 * (paid_members))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(7,2)) AS churn_pct
FROM agg ORDER BY period
