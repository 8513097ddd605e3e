-- uses curated tables
WITH held AS (
    SELECT s.member_id, s.period, arg_max(s.plan_id, p.price) AS plan_id, max(p.price) AS price
    FROM c_subscription s JOIN c_plans p ON s.plan_id = p.plan_id
    WHERE s.member_id IS NOT NULL AND s.period IS NOT NULL
    GROUP BY s.member_id, s.period
)
SELECT member_id, CAST(count(*) AS INTEGER) AS months,
       CAST(count(*) FILTER (WHERE plan_id IN ('B', 'P')) AS INTEGER) AS paid_months,
       CAST(sum(price) AS DECIMAL(12,2)) AS total_fees
FROM held GROUP BY member_id
