-- uses curated tables
WITH agg AS (
    SELECT date_trunc('month', v.watch_date)::DATE AS period, m.genre, count(*) AS views
    FROM c_viewing_history v LEFT JOIN c_movies m USING (movie_id)
    WHERE v.watch_date IS NOT NULL GROUP BY ALL
)
SELECT period, genre, CAST(views AS BIGINT) AS views,
       CAST(CASE WHEN (sum(views) OVER (PARTITION BY period)) > 0 THEN CAST(((20000 * (views) + (sum(views) OVER (PARTITION BY period))) // (2 * (sum(views) OVER (PARTITION BY period)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(7,2)) AS share_pct
FROM agg ORDER BY 1, 2
