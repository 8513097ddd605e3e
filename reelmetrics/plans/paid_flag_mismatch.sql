-- uses curated tables
WITH e AS (
    SELECT movie_id, open_dt, is_not_free,
           CASE WHEN open_dt IS NOT NULL AND year(open_dt) >= 2023 THEN 'Y' ELSE 'N' END AS expected
    FROM c_movies
)
SELECT * FROM e WHERE is_not_free IS NULL OR is_not_free <> expected
