-- uses curated tables
WITH held AS (
    SELECT s.member_id, s.period, arg_max(s.plan_id, p.price) AS plan_id, max(p.price) AS price
    FROM c_subscription s JOIN c_plans p ON s.plan_id = p.plan_id
    WHERE s.member_id IS NOT NULL AND s.period IS NOT NULL
    GROUP BY s.member_id, s.period
), paid AS (
    SELECT DISTINCT member_id, period FROM c_subscription
    WHERE plan_id IN ('B', 'P') AND member_id IS NOT NULL AND period IS NOT NULL
),
numbered AS (
    SELECT member_id, period,
           (year(period) * 12 + month(period)) - row_number() OVER (PARTITION BY member_id ORDER BY period) AS grp
    FROM paid
),
runs AS (
    SELECT member_id, min(period) AS streak_start, count(*) AS months FROM numbered GROUP BY member_id, grp
),
sub AS (
    SELECT member_id, count(*) AS months, count(*) FILTER (WHERE plan_id IN ('B', 'P')) AS paid_months,
           min(period) FILTER (WHERE plan_id IN ('B', 'P')) AS first_paid_month,
           arg_max(plan_id, period) AS latest_plan_id
    FROM held GROUP BY member_id
),
lr AS (SELECT member_id, max(months) AS longest FROM runs GROUP BY member_id),
vw AS (
    SELECT member_id, count(*) AS views, count(DISTINCT movie_id) AS titles, min(watch_date) AS fv,
           max(watch_date) AS lv
    FROM c_viewing_history WHERE member_id IS NOT NULL GROUP BY member_id
)
SELECT m.member_id, m.join_date, CAST(coalesce(s.months, 0) AS INTEGER) AS months,
       CAST(coalesce(s.paid_months, 0) AS INTEGER) AS paid_months, CAST(coalesce(lr.longest, 0) AS INTEGER) AS longest_run,
       s.first_paid_month, s.latest_plan_id, CAST(coalesce(vw.views, 0) AS BIGINT) AS views,
       CAST(coalesce(vw.titles, 0) AS BIGINT) AS titles, vw.fv AS first_view, vw.lv AS last_view
FROM c_members m LEFT JOIN sub s USING (member_id) LEFT JOIN lr USING (member_id) LEFT JOIN vw USING (member_id)
