-- uses curated tables
WITH held AS (
    SELECT member_id, period, max({'p': price, 'id': plan_id}).id AS plan_id, max(price) AS price
    FROM c_subscription JOIN c_plans USING (plan_id)
    WHERE member_id IS NOT NULL AND period IS NOT NULL GROUP BY member_id, period
),
paid AS (SELECT DISTINCT member_id, period FROM c_subscription WHERE plan_id IN ('B', 'P') AND member_id IS NOT NULL AND period IS NOT NULL),
starts AS (
    SELECT member_id, period FROM paid a
    WHERE NOT EXISTS (SELECT 1 FROM paid b WHERE b.member_id = a.member_id AND b.period = a.period - INTERVAL 1 MONTH)
),
ends AS (
    SELECT member_id, period FROM paid a
    WHERE NOT EXISTS (SELECT 1 FROM paid b WHERE b.member_id = a.member_id AND b.period = a.period + INTERVAL 1 MONTH)
),
runs AS (
    SELECT s.member_id, s.period AS start, min(e.period) AS finish
    FROM starts s JOIN ends e ON s.member_id = e.member_id AND e.period >= s.period GROUP BY ALL
),
lengths AS (
    SELECT h.plan_id, datediff('month', r.start, r.finish) + 1 AS n, r.finish < DATE '2024-12-01' AS over
    FROM runs r JOIN held h ON h.member_id = r.member_id AND h.period = r.start
),
steps AS (SELECT plan_id, unnest(range(1, max(n) + 1)) AS months FROM lengths GROUP BY plan_id),
counts AS (
    SELECT s.plan_id, s.months, count(*) FILTER (l.n >= s.months) AS at_risk, count(*) FILTER (l.n = s.months AND l.over) AS ended
    FROM steps s JOIN lengths l USING (plan_id) GROUP BY ALL
)
SELECT c.plan_id, CAST(c.months AS INTEGER) AS months, c.at_risk, c.ended, product(1 - d.ended / d.at_risk) AS survival
FROM counts c JOIN counts d ON d.plan_id = c.plan_id AND d.months <= c.months GROUP BY ALL
