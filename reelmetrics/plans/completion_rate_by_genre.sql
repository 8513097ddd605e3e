-- uses curated tables
WITH agg AS (
    SELECT m.genre, count(*) AS views,
           count(*) FILTER (WHERE lower(v.watch_status) = 'completed') AS done,
           count(*) FILTER (WHERE lower(v.watch_status) = 'partial') AS part
    FROM c_viewing_history v LEFT JOIN c_movies m USING (movie_id) GROUP BY m.genre
)
SELECT genre, CAST(views AS BIGINT) AS views, CAST(done AS BIGINT) AS completed, CAST(part AS BIGINT) AS partial,
       CAST(CASE WHEN (views) > 0 THEN CAST(((20000 * (done) + (views)) // (2 * (views))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(7,2)) AS completed_pct
FROM agg ORDER BY 1
