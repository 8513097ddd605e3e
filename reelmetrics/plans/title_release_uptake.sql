-- uses curated tables
WITH titles AS (SELECT * FROM c_movies WHERE open_dt BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'),
both_stores AS (
    SELECT movie_id, watch_date FROM c_viewing_history UNION ALL SELECT movie_id, watch_date FROM viewing_archive
),
weeks AS (
    SELECT t.movie_id, CAST(w.week AS INTEGER) AS week, t.is_not_free, t.open_dt, t.open_dt + CAST(7 * (w.week - 1) AS INTEGER) AS first_day
    FROM titles t CROSS JOIN range(1, 5) w(week)
),
counts AS (
    SELECT w.movie_id, w.week, w.is_not_free, w.open_dt, count(b.movie_id) AS views
    FROM weeks w LEFT JOIN both_stores b ON b.movie_id = w.movie_id AND b.watch_date BETWEEN w.first_day AND w.first_day + 6
    WHERE w.first_day + 6 <= DATE '2024-12-31' GROUP BY ALL
)
SELECT movie_id, week, is_not_free, open_dt, views, avg(views) OVER (PARTITION BY week, is_not_free) AS status_avg_views FROM counts
