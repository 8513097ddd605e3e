-- uses curated tables
WITH agg AS (
    SELECT date_trunc('month', watch_date)::DATE AS period, movie_id, count(*) AS views
    FROM c_viewing_history WHERE watch_date IS NOT NULL GROUP BY ALL
),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY period ORDER BY views DESC) AS INTEGER) AS rnk FROM agg)
SELECT period, movie_id, CAST(views AS BIGINT) AS views, rnk FROM ranked WHERE rnk <= 10
