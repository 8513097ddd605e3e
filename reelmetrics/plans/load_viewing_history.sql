-- uses curated tables
SELECT * FROM c_viewing_history
