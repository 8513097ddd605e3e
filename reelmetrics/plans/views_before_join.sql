-- uses curated tables
SELECT v.view_id, v.member_id, v.watch_date, m.join_date
FROM c_viewing_history v JOIN c_members m USING (member_id)
WHERE m.join_date IS NOT NULL AND v.watch_date IS NOT NULL AND v.watch_date < m.join_date
