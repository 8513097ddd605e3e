-- uses curated tables
WITH held AS (
    SELECT s.member_id, s.period, arg_max(s.plan_id, p.price) AS plan_id, max(p.price) AS price
    FROM c_subscription s JOIN c_plans p ON s.plan_id = p.plan_id
    WHERE s.member_id IS NOT NULL AND s.period IS NOT NULL
    GROUP BY s.member_id, s.period
),
agg AS (
    SELECT h.plan_id, lower(v.main_device_type) AS device, count(*) AS views
    FROM c_viewing_history v
    LEFT JOIN held h ON h.member_id = v.member_id AND h.period = date_trunc('month', v.watch_date)::DATE
    WHERE v.member_id IS NOT NULL AND v.watch_date IS NOT NULL
    GROUP BY ALL
)
SELECT plan_id, device, CAST(views AS BIGINT) AS views,
       CAST(CASE WHEN (sum(views) OVER (PARTITION BY plan_id)) > 0 THEN CAST(((20000 * (views) + (sum(views) OVER (PARTITION BY plan_id))) // (2 * (sum(views) OVER (PARTITION BY plan_id)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(7,2)) AS share_pct
FROM agg ORDER BY 1, 2
