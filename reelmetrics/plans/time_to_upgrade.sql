-- uses curated tables
WITH cohort AS (
    SELECT m.member_id, date_trunc('month', m.join_date)::DATE AS join_month
    FROM c_members m
    WHERE m.join_date IS NOT NULL AND m.join_date < DATE '2024-12-01'
      AND EXISTS (SELECT 1 FROM c_subscription s
                  WHERE s.member_id = m.member_id AND s.is_new = 'Y' AND s.plan_id = 'F')
), paid AS (
    SELECT DISTINCT member_id, period FROM c_subscription
    WHERE plan_id IN ('B', 'P') AND member_id IS NOT NULL AND period IS NOT NULL
),
firsts AS (
    SELECT c.member_id, c.join_month, min(p.period) AS fu
    FROM cohort c JOIN paid p ON p.member_id = c.member_id AND p.period > c.join_month
    GROUP BY c.member_id, c.join_month
),
hist AS (
    SELECT CAST((year(fu) * 12 + month(fu)) - (year(join_month) * 12 + month(join_month)) AS INTEGER) AS m,
           count(*) AS cnt
    FROM firsts GROUP BY 1
)
SELECT m AS months_to_upgrade, CAST(cnt AS BIGINT) AS cnt, CAST(CASE WHEN ((SELECT sum(cnt) FROM hist)) > 0 THEN CAST(((20000 * (cnt) + ((SELECT sum(cnt) FROM hist))) // (2 * ((SELECT sum(cnt) FROM hist)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(7,2)) AS rate
FROM hist ORDER BY m
