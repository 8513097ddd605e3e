-- uses curated tables
WITH paid AS (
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
)
SELECT member_id, streak_start, CAST(months AS INTEGER) AS months FROM runs
