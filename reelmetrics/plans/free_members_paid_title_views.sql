-- uses curated tables
WITH held AS (
    SELECT s.member_id, s.period, arg_max(s.plan_id, p.price) AS plan_id, max(p.price) AS price
    FROM c_subscription s JOIN c_plans p ON s.plan_id = p.plan_id
    WHERE s.member_id IS NOT NULL AND s.period IS NOT NULL
    GROUP BY s.member_id, s.period
)
SELECT h.period, count(*) AS views, count(DISTINCT v.member_id) AS viewers, count(DISTINCT v.movie_id) AS titles
FROM c_viewing_history v
JOIN held h ON h.member_id = v.member_id AND h.period = date_trunc('month', v.watch_date)::DATE
JOIN c_movies m ON m.movie_id = v.movie_id
WHERE h.plan_id = 'F' AND m.is_not_free = 'Y'
GROUP BY h.period ORDER BY 1
