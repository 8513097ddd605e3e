-- uses curated tables
SELECT lower(email) AS email, count(DISTINCT member_id) AS members
FROM c_members WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT member_id) >= 2 ORDER BY 1
