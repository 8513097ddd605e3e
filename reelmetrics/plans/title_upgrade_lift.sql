-- uses curated tables
WITH held AS (
    SELECT member_id, period, max({'p': price, 'id': plan_id}).id AS plan_id, max(price) AS price
    FROM c_subscription JOIN c_plans USING (plan_id)
    WHERE member_id IS NOT NULL AND period IS NOT NULL GROUP BY member_id, period
),
watched AS (
    SELECT member_id, CAST(date_trunc('month', watch_date) AS DATE) AS period, movie_id FROM c_viewing_history
    WHERE member_id IS NOT NULL AND watch_date IS NOT NULL
),
cases AS (
    SELECT h.member_id, h.period, CAST(any_value(n.plan_id) IN ('B', 'P') AS INTEGER) AS upgrade,
           CASE WHEN count(*) <= 2 THEN 1 WHEN count(*) <= 5 THEN 2 WHEN count(*) <= 10 THEN 3 ELSE 4 END AS band
    FROM held h JOIN held n ON n.member_id = h.member_id AND n.period = h.period + INTERVAL 1 MONTH
    JOIN watched w ON w.member_id = h.member_id AND w.period = h.period WHERE h.plan_id = 'F' GROUP BY h.member_id, h.period
),
expected AS (SELECT *, avg(upgrade) OVER (PARTITION BY band) AS share FROM cases)
SELECT w.movie_id, count(*) AS cases, CAST(sum(upgrade) AS BIGINT) AS upgrades, sum(share) AS expected_upgrades,
       CASE WHEN sum(share) <> 0 THEN sum(upgrade) / sum(share) END AS lift
FROM (SELECT DISTINCT * FROM watched) w JOIN expected USING (member_id, period) GROUP BY w.movie_id
