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
),
longest AS (SELECT member_id, max(months) AS len FROM runs GROUP BY member_id),
agg AS (SELECT count(*) FILTER (WHERE len >= 3) AS k, count(*) AS n FROM longest)
SELECT concat(coalesce(regexp_replace(regexp_replace(CAST(CAST(CAST(CASE WHEN (n) > 0 THEN CAST(((20000 * (k) + (n)) // (2 * (n))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(7,2)) AS DECIMAL(38,2)) AS VARCHAR), '\.?0+$', ''), '^(-?)0\.', '\1.'), ''), '%') AS rate FROM agg
