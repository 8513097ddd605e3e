-- uses curated tables
WITH eligible AS (
    SELECT member_id, date_trunc('month', join_date)::DATE AS jm FROM c_members
    WHERE join_date IS NOT NULL AND join_date <= DATE '2024-12-31'
),
months AS (SELECT (DATE '2024-01-01' + INTERVAL (i) MONTH)::DATE AS period FROM range(12) t(i)),
spine AS (SELECT e.member_id, m.period FROM eligible e JOIN months m ON m.period >= e.jm),
counts AS (
    SELECT member_id, period, count(*) AS n FROM c_subscription
    WHERE member_id IS NOT NULL AND period IS NOT NULL GROUP BY ALL
)
SELECT coalesce(s.member_id, c.member_id) AS member_id, coalesce(s.period, c.period) AS period,
       CASE WHEN s.member_id IS NULL THEN 'outside' WHEN c.n IS NULL THEN 'missing' ELSE 'repeated' END AS issue,
       CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM spine s FULL OUTER JOIN counts c ON s.member_id = c.member_id AND s.period = c.period
WHERE s.member_id IS NULL OR c.n IS NULL OR c.n >= 2
