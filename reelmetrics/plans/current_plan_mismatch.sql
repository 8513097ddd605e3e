-- uses curated tables
WITH held AS (
    SELECT s.member_id, s.period, arg_max(s.plan_id, p.price) AS plan_id, max(p.price) AS price
    FROM c_subscription s JOIN c_plans p ON s.plan_id = p.plan_id
    WHERE s.member_id IS NOT NULL AND s.period IS NOT NULL
    GROUP BY s.member_id, s.period
),
latest AS (SELECT member_id, max(period) AS lp, arg_max(plan_id, period) AS lpid FROM held GROUP BY member_id)
SELECT m.member_id, m.current_plan, l.lp AS latest_period, l.lpid AS latest_plan_id
FROM c_members m JOIN latest l USING (member_id)
LEFT JOIN c_plans p ON lower(p.plan_type) = lower(m.current_plan)
WHERE p.plan_id IS NULL OR p.plan_id <> l.lpid
