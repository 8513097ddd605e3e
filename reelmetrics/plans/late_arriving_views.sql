-- uses curated tables
WITH d AS (
    SELECT date_trunc('month', watch_date)::DATE AS period,
           (CAST(floor(epoch(logged_at) / 86400) AS INTEGER) - (watch_date - DATE '1970-01-01')) AS delay
    FROM c_viewing_history WHERE watch_date IS NOT NULL
)
SELECT period,
       CASE WHEN delay < 0 THEN 'negative' WHEN delay = 0 THEN '0' WHEN delay = 1 THEN '1'
            WHEN delay <= 7 THEN '2-7' WHEN delay <= 30 THEN '8-30' ELSE 'over 30' END AS delay_band,
       count(*) AS views
FROM d GROUP BY ALL ORDER BY 1, 2
