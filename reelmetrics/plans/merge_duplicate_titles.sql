-- uses curated tables
SELECT m.movie_id, min(m.movie_id) OVER (PARTITION BY m.title, m.open_dt) AS kept_movie_id,
       (SELECT count(*) FROM c_viewing_history v WHERE v.movie_id = m.movie_id) AS views
FROM c_movies m
