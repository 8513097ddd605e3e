-- uses curated tables
SELECT m.member_id, m.join_date, min(v.watch_date) AS first_view,
       CAST(min(v.watch_date) - m.join_date AS INTEGER) AS days
FROM c_members m JOIN c_viewing_history v ON v.member_id = m.member_id
WHERE m.join_date IS NOT NULL AND v.watch_date IS NOT NULL
GROUP BY m.member_id, m.join_date
