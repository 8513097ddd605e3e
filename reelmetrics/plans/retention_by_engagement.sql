-- uses curated tables
WITH stats AS (
    SELECT member_id, count(*) AS views, min(watch_date) AS f, max(watch_date) AS l
    FROM c_viewing_history WHERE member_id IS NOT NULL AND watch_date IS NOT NULL
    GROUP BY member_id
),
rates AS (
    SELECT member_id, views, f AS first_view, l AS last_view,
           (31 * views)::DOUBLE / (31 * (12 * (year(l) - year(f)) + month(l) - month(f))
             + CASE WHEN day(l) = day(f) OR (l = last_day(l) AND f = last_day(f)) THEN 0 ELSE day(l) - day(f) END
             + 31) AS rate
    FROM stats
), paid AS (
    SELECT DISTINCT member_id, period FROM c_subscription
    WHERE plan_id IN ('B', 'P') AND member_id IS NOT NULL AND period IS NOT NULL
),
tiers AS (
    SELECT member_id, rate,
           CASE ntile(3) OVER (ORDER BY rate, member_id) WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' ELSE 'High' END AS g
    FROM rates
),
tenure AS (SELECT member_id, count(*) AS kept FROM paid GROUP BY member_id),
agg AS (
    SELECT g, sum(kept) AS sk, count(*) AS n, avg(rate) AS ar
    FROM tiers JOIN tenure USING (member_id) GROUP BY g
)
SELECT g AS view_group, CAST(CASE WHEN (n) > 0 THEN CAST(((200 * (sk) + (n)) // (2 * (n))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(12,2)) AS avg_kept_months, CAST(round(ar, 2) AS DECIMAL(12,2)) AS avg_monthly_views
FROM agg ORDER BY ar
