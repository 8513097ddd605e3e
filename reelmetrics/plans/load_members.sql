-- uses curated tables
SELECT * FROM c_members
