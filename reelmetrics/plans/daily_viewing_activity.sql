-- uses curated tables
SELECT watch_date, count(*) AS views, count(DISTINCT member_id) AS viewers,
       count(*) FILTER (WHERE lower(watch_status) = 'completed') AS completed_views
FROM c_viewing_history WHERE watch_date IS NOT NULL GROUP BY watch_date ORDER BY 1
