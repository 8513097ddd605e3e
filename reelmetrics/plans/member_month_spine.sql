-- uses curated tables
WITH eligible AS (
    SELECT member_id, date_trunc('month', join_date)::DATE AS jm FROM c_members
    WHERE join_date IS NOT NULL AND join_date <= DATE '2024-12-31'
),
months AS (SELECT (DATE '2024-01-01' + INTERVAL (i) MONTH)::DATE AS period FROM range(12) t(i))
SELECT e.member_id, m.period, CASE WHEN m.period = e.jm THEN 'Y' ELSE 'N' END AS is_new
FROM eligible e JOIN months m ON m.period >= e.jm
