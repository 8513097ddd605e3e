-- uses curated tables
WITH stats AS (
    SELECT member_id, count(*) AS views, min(watch_date) AS f, max(watch_date) AS l
    FROM c_viewing_history WHERE member_id IS NOT NULL AND watch_date IS NOT NULL
    GROUP BY member_id
),
rates AS (
    SELECT member_id, views, f AS first_view, l AS last_view,
           (31 * views)::DOUBLE / (31 * (12 * (year(l) - year(f)) + month(l) - month(f))
             + CASE WHEN day(l) = day(f) OR (l = last_day(l) AND f = last_day(f)) THEN 0 ELSE day(l) - day(f) END
             + 31) AS rate
    FROM stats
)
SELECT member_id, CASE ntile(3) OVER (ORDER BY rate, member_id) WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' ELSE 'High' END
       AS view_group
FROM rates
