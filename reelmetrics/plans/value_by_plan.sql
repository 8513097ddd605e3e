-- uses curated tables
WITH watched AS (SELECT member_id, count(*) AS views FROM c_viewing_history GROUP BY member_id)
SELECT plan_type, CAST(round(sum(price * views) + 0.1 * sum(views)) AS BIGINT) AS plan_value
FROM watched INNER JOIN c_subscription USING (member_id) INNER JOIN c_plans USING (plan_id)
GROUP BY plan_type
ORDER BY plan_value DESC
