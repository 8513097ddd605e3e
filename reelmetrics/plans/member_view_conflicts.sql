-- uses curated tables
WITH months AS (
    SELECT member_id, period, count(DISTINCT plan_id) AS plans FROM c_subscription
    WHERE member_id IS NOT NULL AND period IS NOT NULL GROUP BY ALL
)
SELECT v.view_id, v.member_id, date_trunc('month', v.watch_date)::DATE AS period,
       CASE WHEN m.member_id IS NULL THEN 'no_plan' ELSE 'conflicting_plans' END AS issue
FROM c_viewing_history v
LEFT JOIN months m ON m.member_id = v.member_id AND m.period = date_trunc('month', v.watch_date)::DATE
WHERE v.member_id IS NOT NULL AND v.watch_date IS NOT NULL AND (m.member_id IS NULL OR m.plans > 1)
