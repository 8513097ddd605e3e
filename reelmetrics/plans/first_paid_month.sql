-- uses curated tables
WITH paid AS (
    SELECT DISTINCT member_id, period FROM c_subscription
    WHERE plan_id IN ('B', 'P') AND member_id IS NOT NULL AND period IS NOT NULL
)
SELECT member_id, min(period) AS first_paid_month FROM paid GROUP BY member_id
