-- uses curated tables
WITH paid AS (
    SELECT DISTINCT member_id, period FROM c_subscription
    WHERE plan_id IN ('B', 'P') AND member_id IS NOT NULL AND period IS NOT NULL
)
SELECT m.member_id, m.join_date,
       CAST((SELECT count(*) FROM paid p WHERE p.member_id = m.member_id) AS INTEGER) AS paid_months
FROM c_members m
WHERE NOT EXISTS (SELECT 1 FROM c_viewing_history v WHERE v.member_id = m.member_id)
