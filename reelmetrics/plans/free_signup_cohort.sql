-- uses curated tables
WITH cohort AS (
    SELECT m.member_id, date_trunc('month', m.join_date)::DATE AS join_month
    FROM c_members m
    WHERE m.join_date IS NOT NULL AND m.join_date < DATE '2024-12-01'
      AND EXISTS (SELECT 1 FROM c_subscription s
                  WHERE s.member_id = m.member_id AND s.is_new = 'Y' AND s.plan_id = 'F')
)
SELECT member_id, join_month FROM cohort
