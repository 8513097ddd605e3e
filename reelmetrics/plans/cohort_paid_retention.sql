-- uses curated tables
WITH held AS (
    SELECT s.member_id, s.period, arg_max(s.plan_id, p.price) AS plan_id, max(p.price) AS price
    FROM c_subscription s JOIN c_plans p ON s.plan_id = p.plan_id
    WHERE s.member_id IS NOT NULL AND s.period IS NOT NULL
    GROUP BY s.member_id, s.period
),
cohort AS (
    SELECT member_id, date_trunc('month', join_date)::DATE AS jm FROM c_members
    WHERE join_date >= DATE '2024-01-01' AND join_date <= DATE '2024-12-31'
),
sizes AS (SELECT jm, count(*) AS n FROM cohort GROUP BY jm),
grid AS (
    SELECT s.jm, s.n, i AS k, (s.jm + INTERVAL (i) MONTH)::DATE AS period
    FROM sizes s, range(12) t(i) WHERE s.jm + INTERVAL (i) MONTH <= DATE '2024-12-01'
),
payers AS (
    SELECT c.jm, h.period, count(*) AS paid
    FROM cohort c JOIN held h ON h.member_id = c.member_id WHERE h.plan_id IN ('B', 'P') GROUP BY ALL
)
SELECT g.jm AS join_month, CAST(g.k AS INTEGER) AS months_since_join, CAST(g.n AS BIGINT) AS cohort_members,
       CAST(coalesce(p.paid, 0) AS BIGINT) AS paid_members, CAST(CASE WHEN (g.n) > 0 THEN CAST(((20000 * (coalesce(p.paid, 0)) + (g.n)) // (2 * (g.n))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(7,2)) AS paid_pct
FROM grid g LEFT JOIN payers p ON p.jm = g.jm AND p.period = g.period
ORDER BY 1, 2
