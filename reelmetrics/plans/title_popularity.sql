-- uses curated tables
WITH agg AS (
    SELECT movie_id, count(*) AS views, count(DISTINCT member_id) AS viewers,
           count(*) FILTER (WHERE lower(watch_status) = 'completed') AS done
    FROM c_viewing_history GROUP BY movie_id
)
SELECT a.movie_id, m.title, CAST(a.views AS BIGINT) AS views, CAST(a.viewers AS BIGINT) AS viewers,
       CAST(CASE WHEN (a.views) > 0 THEN CAST(((20000 * (a.done) + (a.views)) // (2 * (a.views))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(7,2)) AS completed_pct
FROM agg a JOIN c_movies m USING (movie_id)
