-- uses curated tables
WITH held AS (
    SELECT s.member_id, s.period, arg_max(s.plan_id, p.price) AS plan_id, max(p.price) AS price
    FROM c_subscription s JOIN c_plans p ON s.plan_id = p.plan_id
    WHERE s.member_id IS NOT NULL AND s.period IS NOT NULL
    GROUP BY s.member_id, s.period
)
SELECT date_trunc('month', v.watch_date)::DATE AS period, h.plan_id, count(DISTINCT v.member_id) AS viewers,
       count(*) AS views
FROM c_viewing_history v
LEFT JOIN held h ON h.member_id = v.member_id AND h.period = date_trunc('month', v.watch_date)::DATE
WHERE v.member_id IS NOT NULL AND v.watch_date IS NOT NULL
GROUP BY ALL ORDER BY 1, 2
