-- uses curated tables
WITH vc AS (
    SELECT member_id, count(*) AS views FROM c_viewing_history WHERE member_id IS NOT NULL GROUP BY member_id
),
agg AS (
    SELECT CAST(m.age - m.age % 10 AS INTEGER) AS age_decade, count(*) AS members, count(vc.views) AS viewers,
           coalesce(sum(vc.views), 0) AS views
    FROM c_members m LEFT JOIN vc USING (member_id) GROUP BY 1
)
SELECT age_decade, CAST(members AS BIGINT) AS members, CAST(viewers AS BIGINT) AS viewers,
       CAST(views AS BIGINT) AS views, CAST(CASE WHEN (members) > 0 THEN CAST(((200 * (views) + (members)) // (2 * (members))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(12,2)) AS views_per_member
FROM agg ORDER BY 1
