-- uses curated tables
WITH subs AS (
    SELECT s.member_id, sum(p.price) AS fees
    FROM c_subscription s JOIN c_plans p ON s.plan_id = p.plan_id
    JOIN c_members m ON s.member_id = m.member_id
    GROUP BY s.member_id
),
vc AS (SELECT member_id, count(*) AS views FROM c_viewing_history WHERE member_id IS NOT NULL GROUP BY member_id),
base AS (
    SELECT m.age - m.age % 10 AS age_group, count(*) AS n, sum(s.fees) AS fee, sum(coalesce(vc.views, 0)) AS views
    FROM subs s JOIN c_members m USING (member_id) LEFT JOIN vc USING (member_id)
    GROUP BY 1
),
val AS (SELECT age_group, n, fee + 0.1 * views AS value FROM base)
SELECT concat(coalesce(CAST(age_group AS VARCHAR), ''), '대') AS age_group,
       CAST(round(value) AS BIGINT) AS age_value,
       CAST(CAST(((2 * CAST(value * 100 AS HUGEINT) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2))
         AS age_per_value,
       CAST(rank() OVER (ORDER BY value DESC) AS INTEGER) AS rnk
FROM val ORDER BY rnk
