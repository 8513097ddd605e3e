-- uses curated tables
WITH watched AS (SELECT member_id, count(*) AS views FROM c_viewing_history GROUP BY member_id),
billed AS (
    SELECT member_id, count(*) AS months, sum(price) AS fees
    FROM c_subscription INNER JOIN c_plans USING (plan_id) GROUP BY member_id
),
decades AS (
    SELECT age // 10 * 10 AS decade, sum(months * views) AS pairings, sum(fees * views) + 0.1 * sum(months * views) AS total
    FROM c_members INNER JOIN billed USING (member_id) INNER JOIN watched USING (member_id) GROUP BY decade
)
SELECT coalesce(CAST(decade AS VARCHAR), '') || '대' AS age_group,
       CAST(round(total) AS BIGINT) AS age_value,
       CAST(CAST((2 * CAST(total * 100 AS HUGEINT) + pairings) // (2 * pairings) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2))
         AS age_per_value,
       CAST(rank() OVER (ORDER BY total DESC) AS INTEGER) AS rnk
FROM decades ORDER BY rnk
