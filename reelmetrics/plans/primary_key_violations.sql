WITH ws AS (SELECT ' ' || chr(9) || chr(13) || chr(10) AS chars),
k AS (
    SELECT 'plans' AS table_name, trim(plan_id, (SELECT chars FROM ws)) AS key_value FROM plans
    UNION ALL SELECT 'movies', CAST(movie_id AS VARCHAR) FROM movies
    UNION ALL SELECT 'members', CAST(member_id AS VARCHAR) FROM members
    UNION ALL SELECT 'subscription', CAST(subscription_id AS VARCHAR) FROM subscription
    UNION ALL SELECT 'viewing_history', CAST(view_id AS VARCHAR) FROM viewing_history
)
SELECT table_name, key_value, count(*) AS rows FROM k GROUP BY ALL HAVING key_value IS NULL OR count(*) >= 2
