-- uses curated tables
WITH held AS (
    SELECT s.member_id, s.period, arg_max(s.plan_id, p.price) AS plan_id, max(p.price) AS price
    FROM c_subscription s JOIN c_plans p ON s.plan_id = p.plan_id
    WHERE s.member_id IS NOT NULL AND s.period IS NOT NULL
    GROUP BY s.member_id, s.period
),
agg AS (
    SELECT period, count(*) AS members, count(*) FILTER (WHERE plan_id IN ('B', 'P')) AS paid_members,
           sum(price) AS revenue
    FROM held GROUP BY period
)
SELECT period, CAST(members AS BIGINT) AS members, CAST(paid_members AS BIGINT) AS paid_members,
       CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(CAST(((2 * CAST(revenue * 100 AS HUGEINT) + members) // (2 * members)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(12,2)) AS arpu
FROM agg ORDER BY period
