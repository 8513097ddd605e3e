-- uses curated tables
SELECT member_id, movie_id, count(*) AS views, min(watch_date) AS first_watch, max(watch_date) AS last_watch
FROM c_viewing_history WHERE member_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
