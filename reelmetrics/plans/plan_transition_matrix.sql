-- uses curated tables
WITH held AS (
    SELECT s.member_id, s.period, arg_max(s.plan_id, p.price) AS plan_id, max(p.price) AS price
    FROM c_subscription s JOIN c_plans p ON s.plan_id = p.plan_id
    WHERE s.member_id IS NOT NULL AND s.period IS NOT NULL
    GROUP BY s.member_id, s.period
)
SELECT a.period, a.plan_id AS from_plan, b.plan_id AS to_plan, count(*) AS members
FROM held a JOIN held b ON a.member_id = b.member_id AND b.period = a.period + INTERVAL 1 MONTH
GROUP BY ALL ORDER BY 1, 2, 3
