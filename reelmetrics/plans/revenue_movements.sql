-- uses curated tables
WITH held AS (
    SELECT member_id, period, max({'p': price, 'id': plan_id}).id AS plan_id, max(price) AS price
    FROM c_subscription JOIN c_plans USING (plan_id)
    WHERE member_id IS NOT NULL AND period IS NOT NULL GROUP BY member_id, period
),
months AS (SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period FROM held),
grid AS (
    SELECT m.period, p.member_id, coalesce(h.price, 0) AS fee, coalesce(b.price, 0) AS before,
           EXISTS (SELECT 1 FROM held e WHERE e.member_id = p.member_id AND e.period < m.period AND e.price > 0) AS paid
    FROM months m CROSS JOIN (SELECT DISTINCT member_id FROM held) p
    LEFT JOIN held h ON h.member_id = p.member_id AND h.period = m.period
    LEFT JOIN held b ON b.member_id = p.member_id AND b.period = m.period - INTERVAL 1 MONTH
)
SELECT period, CAST(sum(before) AS DECIMAL(18, 2)) AS opening_revenue,
       CAST(coalesce(sum(fee) FILTER (before = 0 AND NOT paid), 0) AS DECIMAL(18, 2)) AS new_revenue,
       CAST(coalesce(sum(fee) FILTER (before = 0 AND paid), 0) AS DECIMAL(18, 2)) AS returned_revenue,
       CAST(coalesce(sum(fee - before) FILTER (before > 0 AND fee > before), 0) AS DECIMAL(18, 2)) AS upgraded_revenue,
       CAST(coalesce(sum(fee - before) FILTER (fee > 0 AND fee < before), 0) AS DECIMAL(18, 2)) AS downgraded_revenue,
       CAST(coalesce(sum(-before) FILTER (fee = 0), 0) AS DECIMAL(18, 2)) AS lapsed_revenue,
       CAST(sum(fee) AS DECIMAL(18, 2)) AS closing_revenue
FROM grid GROUP BY period
