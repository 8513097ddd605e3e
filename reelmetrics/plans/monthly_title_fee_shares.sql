-- uses curated tables
WITH held AS (
    SELECT member_id, period, max({'p': price, 'id': plan_id}).id AS plan_id, max(price) AS price
    FROM c_subscription JOIN c_plans USING (plan_id)
    WHERE member_id IS NOT NULL AND period IS NOT NULL GROUP BY member_id, period
),
watched AS (
    SELECT h.period, h.member_id, v.movie_id, CAST(h.price AS DOUBLE) / greatest(count(v.view_id) OVER (PARTITION BY h.member_id, h.period), 1) AS part,
           v.view_id
    FROM held h LEFT JOIN c_viewing_history v ON v.member_id = h.member_id AND date_trunc('month', v.watch_date) = h.period
    WHERE h.price > 0
)
SELECT period, movie_id, count(view_id) AS views, count(DISTINCT member_id) AS members, sum(part) AS fee_share
FROM watched GROUP BY period, movie_id
