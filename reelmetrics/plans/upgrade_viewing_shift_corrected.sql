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
),
agg AS (
    SELECT count(*) AS n, sum(b) AS sb, sum(a) AS sa, sum(r) AS sr,
           avg(CASE WHEN a > 0 THEN r::DOUBLE / a END) AS share
    FROM counts
)
SELECT CAST(CASE WHEN (n) > 0 THEN CAST(((200 * (sb) + (n)) // (2 * (n))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(12,2)) AS avg_free_view_cnt, CAST(CASE WHEN (n) > 0 THEN CAST(((200 * (sa) + (n)) // (2 * (n))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(12,2)) AS avg_first_upgrade_view,
       CAST(CASE WHEN (n) > 0 THEN CAST(((200 * (sr) + (n)) // (2 * (n))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(12,2)) AS avg_first_upgrade_recent_view,
       concat(coalesce(regexp_replace(regexp_replace(CAST(CAST(CASE WHEN sb > 0 THEN sign(sa - sb) * CAST(CASE WHEN (sb) > 0 THEN CAST(((20000 * (abs(sa - sb)) + (sb)) // (2 * (sb))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(7,2)) END AS DECIMAL(38,2)) AS VARCHAR), '\.?0+$', ''), '^(-?)0\.', '\1.'), ''), '%') AS pct_increase,
       concat(coalesce(regexp_replace(regexp_replace(CAST(CAST(round(100 * share, 2) AS DECIMAL(38,2)) AS VARCHAR), '\.?0+$', ''), '^(-?)0\.', '\1.'), ''), '%') AS pct_recent_view
FROM agg
