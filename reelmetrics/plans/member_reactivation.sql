-- uses curated tables
WITH held AS (
    SELECT member_id, period, max({'p': price, 'id': plan_id}).id AS plan_id, max(price) AS price
    FROM c_subscription JOIN c_plans USING (plan_id)
    WHERE member_id IS NOT NULL AND period IS NOT NULL GROUP BY member_id, period
),
paid AS (SELECT * FROM held WHERE plan_id IN ('B', 'P')),
pairs AS (
    SELECT b.member_id, b.period AS returned_period, max(a.period) AS last_paid_period, any_value(b.plan_id) AS plan_id
    FROM paid a JOIN paid b ON a.member_id = b.member_id AND a.period < b.period GROUP BY b.member_id, b.period
)
SELECT member_id, returned_period, last_paid_period,
       CAST(datediff('month', last_paid_period, returned_period) - 1 AS INTEGER) AS gap_months, plan_id
FROM pairs p
WHERE EXISTS (SELECT 1 FROM held f WHERE f.member_id = p.member_id AND f.plan_id = 'F'
              AND f.period > p.last_paid_period AND f.period < p.returned_period)
