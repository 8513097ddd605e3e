-- uses curated tables
SELECT v.view_id, v.member_id, v.movie_id, v.watch_date, m.open_dt
FROM c_viewing_history v JOIN c_movies m USING (movie_id)
WHERE v.watch_date IS NOT NULL AND m.open_dt IS NOT NULL AND v.watch_date < m.open_dt
