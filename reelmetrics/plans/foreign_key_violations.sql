WITH ws AS (SELECT ' ' || chr(9) || chr(13) || chr(10) AS chars)
SELECT 'subscription.member_id' AS relation, CAST(member_id AS VARCHAR) AS key_value, count(*) AS rows
FROM subscription s WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members)
GROUP BY ALL
UNION ALL
SELECT 'subscription.plan_id', trim(plan_id, (SELECT chars FROM ws)), count(*)
FROM subscription WHERE plan_id IS NOT NULL
  AND trim(plan_id, (SELECT chars FROM ws)) NOT IN (SELECT trim(plan_id, (SELECT chars FROM ws)) FROM plans)
GROUP BY ALL
UNION ALL
SELECT 'viewing_history.member_id', CAST(member_id AS VARCHAR), count(*)
FROM viewing_history WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members)
GROUP BY ALL
UNION ALL
SELECT 'viewing_history.movie_id', CAST(movie_id AS VARCHAR), count(*)
FROM viewing_history WHERE movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY ALL
