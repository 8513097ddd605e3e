-- uses curated tables
WITH cohort AS (
    SELECT m.member_id, date_trunc('month', m.join_date)::DATE AS join_month
    FROM c_members m
    WHERE m.join_date IS NOT NULL AND m.join_date < DATE '2024-12-01'
      AND EXISTS (SELECT 1 FROM c_subscription s
                  WHERE s.member_id = m.member_id AND s.is_new = 'Y' AND s.plan_id = 'F')
),
fum AS (
    SELECT member_id, min(period) AS fum FROM c_subscription
    WHERE plan_id IN ('B', 'P') AND member_id IS NOT NULL AND period IS NOT NULL GROUP BY member_id
),
counts AS (
    SELECT c.member_id,
           count(*) FILTER (WHERE v.watch_date >= c.join_month AND v.watch_date < f.fum) AS b,
           count(*) FILTER (WHERE v.watch_date >= f.fum AND v.watch_date < f.fum + INTERVAL 1 MONTH) AS a,
           count(*) FILTER (WHERE v.watch_date >= f.fum AND v.watch_date < f.fum + INTERVAL 1 MONTH
                            AND mv.is_not_free = 'Y') AS r
    FROM cohort c JOIN fum f ON c.member_id = f.member_id
    JOIN c_viewing_history v ON v.member_id = c.member_id
    LEFT JOIN c_movies mv ON mv.movie_id = v.movie_id
    GROUP BY c.member_id
)
SELECT member_id, CAST(b AS BIGINT) AS b, CAST(a AS BIGINT) AS a, CAST(r AS BIGINT) AS r FROM counts
