-- uses curated tables
WITH rows_ AS (
    SELECT s.member_id, s.period, p.plan_type, p.price
    FROM c_subscription s JOIN c_plans p ON s.plan_id = p.plan_id
    JOIN c_members m ON s.member_id = m.member_id
),
fees AS (SELECT plan_type, sum(price) AS fees FROM rows_ GROUP BY plan_type),
credits AS (
    SELECT r.plan_type, count(*) AS views
    FROM (SELECT DISTINCT member_id, period, plan_type FROM rows_ WHERE period IS NOT NULL) r
    JOIN c_viewing_history v ON v.member_id = r.member_id
     AND date_trunc('month', v.watch_date)::DATE = r.period
    GROUP BY r.plan_type
)
SELECT f.plan_type, CAST(round(f.fees + 0.1 * coalesce(c.views, 0)) AS BIGINT) AS plan_value
FROM fees f LEFT JOIN credits c USING (plan_type)
ORDER BY 2 DESC
